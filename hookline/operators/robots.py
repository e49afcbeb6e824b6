"""robots.txt policy as table operations.

A stored robots.txt body is split into numbered lines and classified; window
functions over each origin's lines recover the groups a line-by-line parser would
build. The winning group for the crawler's agent is chosen per origin, its rules
are packed into one hash table, and every listed URL is decided by the first
rule whose normalised path prefixes the URL's normalised path.

Parsing rules (those of the Python standard library parser):

* lines split on LF, CR or CR LF; '#' starts a comment; fields are case-insensitive;
* a group is one or more User-agent lines then rules; it ends at an empty line or at
  a User-agent line after a rule; rules outside a group are ignored, and a group
  without rules is dropped; Crawl-delay and Request-rate lines count as rules for
  group boundaries;
* the first group naming a substring of the agent token wins, else the first group
  containing '*', else everything is allowed;
* in the group the first rule whose path is '*' or a prefix of the URL's path wins;
  an empty Disallow allows; no match allows.

Every file is bounded in size, so the per-origin windows and rule arrays are
bounded too, whatever the number of listed URLs per origin.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.functions.urls import clean_url, url_netloc, url_scheme
from hookline.schema import USER_AGENT
from hookline.session import shuffled_for_stream
from hookline.sources.tables import latest_robots

# Characters the parser's strip() removes: Unicode white space plus the separators
# U+001C to U+001F.
_WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes as UTF-8 (bad sequences become U+FFFD); '+' stays '+' and a
    '%' not followed by two hex digits stays as it is."""
    prepared = F.regexp_replace(F.replace(c, F.lit("+"), F.lit("%2B")),
                                "%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(prepared), c)


def percent_encode(c: Column) -> Column:
    """Percent-encode UTF-8 bytes of every character except letters, digits, '_.-~'
    and '/' (upper-case hex)."""
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("%2F"), F.lit("/"))


def _drop_empty_query_fragment(c: Column) -> Column:
    c = F.regexp_replace(c, r"^([^#]*)#$", "$1")
    return F.regexp_replace(c, r"^([^?#]*)\?(#|$)", "$1$2")


def normalised_rule_path(value: Column) -> Column:
    """A rule's path as the matcher compares it: decoded, re-assembled, re-encoded."""
    return percent_encode(_drop_empty_query_fragment(clean_url(percent_decode(value))))


def normalised_target(url: Column) -> Column:
    """The part of a URL a rule is matched against: path, parameters, query and
    fragment of the decoded URL, re-encoded; '/' when empty."""
    rest = F.regexp_replace(clean_url(percent_decode(url)),
                            r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?", "")
    t = percent_encode(_drop_empty_query_fragment(rest))
    return F.when(t == "", F.lit("/")).otherwise(t)


def url_origin(url: Column) -> Column:
    """Lower-cased scheme, '://', and the netloc as written (user and port kept)."""
    return F.concat(url_scheme(url), F.lit("://"), url_netloc(url))


@lru_cache(maxsize=4)
def _line_expressions(jvm_id: int) -> tuple:
    """Classification expressions of a robots.txt line, built once per process."""
    content = _strip(F.regexp_replace(F.col("line"), "#.*$", ""))
    field = F.lower(_strip(F.substring_index(content, ":", 1)))
    value = percent_decode(_strip(F.regexp_extract(content, r"^[^:]*:(.*)$", 1)))
    kind = (F.when(F.col("line") == "", F.lit("empty"))
             .when(~content.contains(":"), F.lit("skip"))
             .when(field == "user-agent", F.lit("ua"))
             .when(field.isin("allow", "disallow"), F.lit("rule"))
             .when(field.isin("crawl-delay", "request-rate"), F.lit("delay"))
             .otherwise(F.lit("skip")))
    delay = F.when((field == "crawl-delay") & value.rlike("^[0-9]{1,9}$"), value.cast("long"))
    return kind.alias("kind"), value.alias("value"), (field == "allow").alias("allow"), delay.alias("delay")


def robots_lines(robots: DataFrame) -> DataFrame:
    """Latest status-200 file per origin, exploded into classified, numbered lines:
    ``origin, line_no, kind, value, allow, delay`` with kind in ua, rule, delay, empty or skip."""
    latest = latest_robots(robots).where(F.col("status") == 200)
    lines = latest.select(
        "origin",
        F.posexplode(F.split(F.coalesce(F.col("body"), F.lit("")), r"\r\n|\r|\n", -1))
        .alias("line_no", "line"))
    return lines.select("origin", "line_no", *_line_expressions(id(robots.sparkSession._jvm)))


def robots_groups(robots: DataFrame) -> DataFrame:
    """Groups and ordered rules of each origin's latest robots.txt.

    Columns: ``origin, group_no, agents (array), has_star, rule_no, allow, path``;
    one row per rule (groups without rules are dropped, as the parser drops them).
    ``path`` is normalised for matching; an empty Disallow is an Allow of ''.
    """
    return _groups(robots).drop("delay")


def _groups(robots: DataFrame) -> DataFrame:
    """``robots_groups`` with ``delay``, the seconds in a group's last valid Crawl-delay line."""
    lines = robots_lines(robots)
    by_origin = Window.partitionBy("origin").orderBy("line_no")
    lines = lines.withColumn(
        "seg", F.sum((F.col("kind") == "empty").cast("int")).over(
            by_origin.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_seg = Window.partitionBy("origin", "seg").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    sig = F.when(F.col("kind").isin("ua", "rule", "delay"), F.col("kind"))
    lines = (lines
             .withColumn("prev_sig", F.last(sig, ignorenulls=True).over(in_seg))
             .withColumn("ua_before", F.max((F.col("kind") == "ua").cast("int")).over(in_seg)))
    new_group = (F.col("kind") == "ua") & (F.col("prev_sig").isNull()
                                           | F.col("prev_sig").isin("rule", "delay"))
    lines = lines.withColumn(
        "group_no", F.sum(new_group.cast("int")).over(
            by_origin.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    valid_rule = F.col("kind").isin("rule", "delay") & (F.col("ua_before") == 1)
    grouped = (lines.where((F.col("kind") == "ua") | valid_rule)
               .groupBy("origin", "group_no")
               .agg(F.sort_array(F.collect_list(F.when(F.col("kind") == "ua",
                                                       F.struct("line_no", "value"))))
                    .alias("_agents"),
                    F.sort_array(F.collect_list(F.when(F.col("kind") == "rule",
                                                       F.struct("line_no", "allow", "value"))))
                    .alias("_rules"),
                    F.max(valid_rule.cast("int")).alias("_committed"),
                    F.max(F.when(F.col("delay").isNotNull(), F.struct("line_no", "delay"))).alias("_delay"))
               .where(F.col("_committed") == 1))
    agents = F.transform("_agents", lambda a: a["value"])
    out = grouped.select(
        "origin", "group_no", agents.alias("agents"), F.col("_delay.delay").alias("delay"),
        F.array_contains(agents, "*").alias("has_star"),
        F.posexplode_outer("_rules").alias("rule_no", "r"))
    path = normalised_rule_path(F.col("r.value"))
    allow = F.col("r.allow") | (F.col("r.value") == "")
    return out.select("origin", "group_no", "agents", "has_star", "rule_no",
                      F.when(F.col("r").isNotNull(), allow).alias("allow"),
                      F.when(F.col("r").isNotNull(), path).alias("path"), "delay")


def applied_rules(robots: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Rules of the one group that applies to the agent at each origin.

    Columns: ``origin, named, rule_no, allow, path, delay``. ``named`` tells a group naming the agent
    from one for '*'. A group with nothing but delays gives one row with a null rule_no;
    an origin without a status-200 file or a matching group gives none.
    """
    token = user_agent.split("/")[0].lower()
    groups = _groups(robots)
    named = ~F.col("has_star") & F.exists("agents", lambda a: F.lit(token).contains(F.lower(a)))
    ranked = (groups.select("origin", "group_no", "rule_no", "allow", "path", "delay",
                            F.when(named, F.lit(0)).when(F.col("has_star"), F.lit(1))
                            .alias("prio"))
                    .where(F.col("prio").isNotNull()))
    chosen = ranked.groupBy("origin").agg(
        F.min(F.struct("prio", "group_no")).alias("pick"))
    return (ranked.join(chosen, "origin")
                  .where((F.col("prio") == F.col("pick.prio"))
                         & (F.col("group_no") == F.col("pick.group_no")))
                  .select("origin", (F.col("prio") == 0).alias("named"), "rule_no", "allow", "path", "delay"))


def origin_policies(robots: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """One row per origin with a status-200 file whose groups apply to the agent, its rules laid
    out to be found by path.

    ``table`` has as many slots as there are rules; slot h holds the rules whose path hashes to h,
    each as (rule_no, allow, path). ``lengths`` lists the lengths of the paths. A URL is looked up
    by its beginnings of those lengths, not compared with every rule.
    """
    path = F.when(F.col("path") != "*", F.col("path")).otherwise("").alias("path")
    files = applied_rules(robots, user_agent).where("rule_no is not null").groupBy("origin").agg(
        F.collect_list(F.struct("rule_no", "allow", path)).alias("rules"))
    slots = F.size("rules")
    placed = F.transform("rules", lambda r: F.struct(_slot(r["path"], slots).alias("slot"), r.alias("rule")))
    every = F.transform(F.sequence(F.lit(0), slots - 1), lambda i: F.struct(
        i.cast("long").alias("slot"), F.when(F.lit(False), F.col("rules")[0]).alias("rule")))
    table = (files.select("origin", F.inline(F.concat(placed, every))).groupBy("origin", "slot").agg(F.collect_list("rule").alias("rules"))
             .groupBy("origin").agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "rules"))), lambda x: x["rules"]).alias("table")))
    lengths = F.array_distinct(F.transform(F.flatten("table"), lambda r: F.length(r["path"])))
    return table.withColumn("lengths", lengths)


def _slot(path: Column, slots: Column) -> Column:
    return F.pmod(F.xxhash64(path), slots.cast("long"))


def group_coverage(robots: DataFrame, user_agent: str = USER_AGENT) -> DataFrame:
    """Which group applies to the agent at every origin: ``origin, applied_group, rules``.

    ``applied_group`` is 'named', '*' or 'none'; ``rules`` counts its Allow and Disallow lines.
    """
    found = applied_rules(robots, user_agent).groupBy("origin").agg(
        F.max(F.when(F.col("named"), "named").otherwise("*")).alias("applied_group"),
        F.count("rule_no").alias("rules"))
    return robots.select("origin").distinct().join(found, "origin", "left").select(
        "origin", F.coalesce("applied_group", F.lit("none")).alias("applied_group"),
        F.coalesce("rules", F.lit(0)).cast("bigint").alias("rules"))


@lru_cache(maxsize=8)
def _decision(url_col: str, jvm_id: int) -> Column:
    """The allow decision of a URL by its origin's ``table`` and ``lengths``: that of the first of
    the rules whose path begins the URL's target."""
    def found(target: Column) -> Column:
        starts = F.transform(F.filter("lengths", lambda n: n <= F.length(target)), lambda n: F.left(target, n))
        return F.array_min(F.flatten(F.transform(starts, lambda start: F.filter(
            F.get("table", _slot(start, F.size("table")).cast("int")), lambda r: r["path"] == start))))["allow"]

    # passed in as a lambda variable, the target is computed once
    return F.coalesce(F.transform(F.array(normalised_target(F.col(url_col))), found)[0], F.lit(True))


def robots_allowed(urls: DataFrame, robots: DataFrame, url_col: str = "URL",
                   user_agent: str = USER_AGENT) -> DataFrame:
    """Add ``origin`` and ``allowed`` to every row of ``urls``.

    A URL is allowed when its origin has no status-200 latest file, when no group
    applies to the agent, or when the first matching rule allows it. The policy
    table has one row per origin; the join is keyed by origin and adaptive
    execution splits a hot origin's URL partition across tasks.
    """
    policies = origin_policies(robots, user_agent).withColumnRenamed("origin", "_po")
    u = urls.withColumn("origin", url_origin(F.col(url_col)))
    policies = shuffled_for_stream(policies, urls)
    j = u.join(policies, u["origin"] == policies["_po"], "left")
    allowed = _decision(url_col, id(urls.sparkSession._jvm))
    return j.withColumn("allowed", allowed).drop("_po", "table", "lengths")
