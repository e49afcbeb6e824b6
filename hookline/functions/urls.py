"""Column expressions over URL strings.

All of these run inside the JVM (regular expressions and higher-order functions),
so they stay in whole-stage code generation or in interpreted Catalyst
expressions and never cross into Python.

The library's notion of a URL follows the lenient parser of its language runtime:
leading spaces and control characters are stripped, tab, CR and LF are removed
anywhere, an optional scheme is a letter followed by letters, digits, ``+``, ``-``
or ``.`` and a colon, and the network location is the text after ``//`` up to the
first ``/``, ``?`` or ``#``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hookline.schema import SHORTENERS

# Optional scheme, then '//' and the network location (captured).
NETLOC_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"
# Same, but the capture stops at the first ':' (the domain).
DOMAIN_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#:]*)"
SCHEME_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*):"

_H = "[0-9a-fA-F]{1,4}"
_V4 = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
# Textual IPv6 address: eight hextets, one '::' run of at least one zero hextet,
# and an optional dotted IPv4 tail counting as two hextets.
IPV6_PATTERN = "^(?:" + "|".join(
    [
        f"(?:{_H}:){{7}}{_H}",
        f"(?:{_H}:){{1,7}}:",
        f"(?:{_H}:){{1,6}}:{_H}",
        f"(?:{_H}:){{1,5}}(?::{_H}){{1,2}}",
        f"(?:{_H}:){{1,4}}(?::{_H}){{1,3}}",
        f"(?:{_H}:){{1,3}}(?::{_H}){{1,4}}",
        f"(?:{_H}:){{1,2}}(?::{_H}){{1,5}}",
        f"{_H}:(?::{_H}){{1,6}}",
        f":(?:(?::{_H}){{1,7}}|:)",
        f"(?:{_H}:){{6}}{_V4}",
        f"::(?:{_H}:){{0,5}}{_V4}",
    ]
    + [f"(?:{_H}:){{{k}}}:(?:{_H}:){{0,{5 - k}}}{_V4}" for k in range(1, 6)]
) + ")$"
# Bracketed "future" address form: 'v', hex digits, '.', anything.
IPVFUTURE_PATTERN = r"^v[a-fA-F0-9]+\..+$"


def clean_url(url: Column) -> Column:
    """Strip leading spaces and C0 controls, then drop every tab, CR and LF."""
    return F.regexp_replace(F.regexp_replace(url, F.lit(r"^[\x00-\x20]+"), F.lit("")),
                            F.lit("[\t\r\n]"), F.lit(""))


def url_netloc(url: Column) -> Column:
    """Network location as written (user, password and port kept); '' without '//'."""
    return F.regexp_extract(clean_url(url), NETLOC_PATTERN, 1)


def url_domain(url: Column) -> Column:
    """The domain: netloc up to its first ':', lower-cased; '' without '//'."""
    return F.lower(F.regexp_extract(clean_url(url), DOMAIN_PATTERN, 1))


def url_scheme(url: Column) -> Column:
    """Lower-cased scheme, or '' when the URL has none."""
    return F.lower(F.regexp_extract(clean_url(url), SCHEME_PATTERN, 1))


def _is_ipv6_literal(host: Column) -> Column:
    addr = F.regexp_extract(host, r"^([^%]*)", 1)
    has_scope = host.contains("%")
    scope = F.regexp_extract(host, r"^[^%]*%(.*)$", 1)
    scope_ok = ~has_scope | ((F.length(scope) > 0) & ~scope.contains("%"))
    return (F.length(addr) <= 45) & addr.rlike(IPV6_PATTERN) & scope_ok


def netloc_is_malformed(netloc: Column) -> Column:
    """True when the URL parser would reject the netloc: a '[' without ']' or the
    reverse, or a bracketed host that is neither an IPv6 literal nor a 'v' form."""
    has_open = netloc.contains("[")
    has_close = netloc.contains("]")
    host = F.regexp_extract(netloc, r"\[([^\]]*)", 1)
    bracket_ok = host.rlike(IPVFUTURE_PATTERN) | _is_ipv6_literal(host)
    return (has_open != has_close) | (has_open & has_close & ~bracket_ok)


def url_is_malformed(url: Column) -> Column:
    return netloc_is_malformed(url_netloc(url))


_IPV4_PART_VALUES = """
transform(split({d}, '[.]', -1), p -> CASE
  WHEN p RLIKE '^0[xX][0-9a-fA-F]+$' THEN
    CASE WHEN length(regexp_replace(substr(p, 3), '^0+', '')) > 8 THEN 99999999999
         ELSE cast(conv(substr(p, 3), 16, 10) AS BIGINT) END
  WHEN p RLIKE '^0[0-7]*$' THEN
    CASE WHEN length(regexp_replace(p, '^0+', '')) > 11 THEN 99999999999
         ELSE cast(conv(p, 8, 10) AS BIGINT) END
  WHEN p RLIKE '^[1-9][0-9]*$' THEN
    CASE WHEN length(p) > 10 THEN 99999999999 ELSE cast(p AS BIGINT) END
  ELSE -1 END)
"""


def is_lenient_ipv4(domain_col: str) -> Column:
    """1/0: the classic lenient IPv4 spelling of the socket library.

    One to four '.'-separated parts, each decimal, octal (leading 0) or hex (0x);
    every part but the last is at most 255 and the last fills the remaining bytes.
    ``domain_col`` names a column holding the domain.
    """
    values = F.expr(_IPV4_PART_VALUES.format(d=f"`{domain_col}`"))
    n = F.size(values)
    limits = F.array(*[F.lit(v) for v in (4294967295, 16777215, 65535, 255)])
    last_ok = F.try_element_at(values, F.lit(-1)) <= F.try_element_at(limits, n)
    heads_ok = F.forall(F.slice(values, 1, F.greatest(n - 1, F.lit(1))),
                        lambda v: (v >= 0) & (v <= 255))
    ok = (n >= 1) & (n <= 4) & (F.try_element_at(values, F.lit(-1)) >= 0) & last_ok & (
        (n == 1) | heads_ok)
    return ok.cast("int")


def url_feature_columns(url_col: str = "URL") -> list[Column]:
    """The eight URL-only features, in output order, null for a null or malformed URL.

    Expects a column ``_d`` holding ``url_domain(url)`` on the frame (see
    :func:`with_url_features`), so the domain is computed once per row.
    """
    url = F.col(url_col)
    d = F.col("_d")
    void = url.isNull() | F.col("_bad")
    feats = [
        ("num_subdomains", (F.length(d) - F.length(F.replace(d, F.lit("."), F.lit("")))).cast("bigint")),
        ("is_ip_address", is_lenient_ipv4("_d")),
        ("has_at_symbol", url.contains("@").cast("int")),
        ("has_hyphen_in_domain", d.contains("-").cast("int")),
        ("num_digits_in_url", F.regexp_count(url, F.lit(r"\p{Nd}")).cast("bigint")),
        ("double_slash_redirect", (F.locate("//", url, 8) > 0).cast("int")),
        ("https_in_url", F.lower(F.col("_netloc")).contains("https").cast("int")),
        ("uses_shortening_service",
         F.greatest(*[d.contains(s) for s in SHORTENERS]).cast("int")),
    ]
    return [F.when(~void, c).alias(n) for n, c in feats]


def with_url_parts(df, url_col: str = "URL"):
    """Add helper columns ``_netloc``, ``_d`` (domain) and ``_bad`` (malformed netloc)."""
    return (df.withColumn("_netloc", url_netloc(F.col(url_col)))
              .withColumn("_d", F.lower(F.regexp_extract(F.col("_netloc"), r"^([^:]*)", 1)))
              .withColumn("_bad", netloc_is_malformed(F.col("_netloc"))))
