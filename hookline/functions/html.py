"""Column expressions over stored page bodies and page text.

A page is scanned once by a single regular expression whose matches are the page's
tokens: comments, whole script and style elements, titles holding plain text, and
start tags. Markup inside comments, scripts and styles therefore never becomes an
element. Possessive quantifiers and end-of-input fallbacks keep the scan linear on
hostile pages (thousands of unclosed tags, a tag with thousands of attributes, an
unclosed comment).

Each kept token becomes a struct ``(tag, src, href, action, name, http_equiv, type,
text)``: attributes are null when absent and ``''`` when valueless, a repeated
attribute keeps its last value, and character references in values are decoded.
``text`` is the raw content of a script or style element, the decoded text of a
title holding plain text, and null otherwise.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The inside of a start tag: a '>' within a quoted attribute value does not end it.
_TAG_INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
# Tokens of a page, in document order.
TOKEN_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<script(?:\s{_TAG_INSIDE})?>.*?(?:</script\s*+>|\z)"
    rf"|<style(?:\s{_TAG_INSIDE})?>.*?(?:</style\s*+>|\z)"
    rf"|<title(?:\s{_TAG_INSIDE})?>(?:[^<]|<(?![a-z/!?]))*+</title\s*+>"
    rf"|<[a-z]{_TAG_INSIDE}>?"
)
# One attribute inside a start tag: name, optional '=' and quoted or bare value.
ATTRIBUTE_PATTERN = (
    r"(?<=['\"\s/])[^\s/>][^\s/=>]*+(?:\s*+=++\s*+(?:'[^']*+'|\"[^\"]*+\"|(?!['\"])[^>\s]*+))?"
)
ATTRIBUTE_NAME_PATTERN = r"^([^\s/>][^\s/=>]*+)"
ATTRIBUTE_VALUE_PATTERN = r"^[^\s/>][^\s/=>]*+\s*+=++\s*+(.*)$"
TAG_NAME_PATTERN = r"^<([a-zA-Z][^\t\n\r\f />\x00]*)"
# Address-like strings: a maximal run of letters, numbers, '_', '.', '-', then '@',
# then a maximal non-empty run of the same characters.
EMAIL_PATTERN = r"(?<![\p{L}\p{N}_.\-])[\p{L}\p{N}_.\-]++@[\p{L}\p{N}_.\-]++"
# An ASCII letter followed by three or more decimal digits.
OBFUSCATION_PATTERN = r"[a-zA-Z]\p{Nd}{3}"

# The named character references of HTML 5: those ending in ';', and the older ones that
# are also recognised without it, longest first.
_NAMED = {n[:-1]: c for n, c in html5.items() if n.endswith(";")}
_BARE = sorted((n for n in html5 if not n.endswith(";")), key=lambda n: (-len(n), n))

# Tags whose attributes the element features read; other elements carry only
# their tag, which keeps parsing cheap on text-heavy pages.
ATTRIBUTE_TAGS = ["a", "form", "img", "script", "link", "meta", "input"]
# Attributes the element features read.
ELEMENT_ATTRIBUTES = [("src", "src"), ("href", "href"), ("action", "action"),
                      ("name", "name"), ("http_equiv", "http-equiv"), ("type", "type")]

_ESC = ""


def decode_body(body: Column) -> Column:
    """Page text of a stored body: UTF-8 with every invalid byte dropped, then CR LF
    and lone CR turned into LF. A leading byte-order mark is kept.

    Invalid byte runs are first replaced by U+FFFD and then removed; genuine U+FFFD
    characters are protected by a private-use escape so they survive.
    """
    raw = body.cast("string")
    s = F.replace(raw, F.lit(_ESC), F.lit(_ESC + "0"))
    s = F.replace(s, F.lit("�"), F.lit(_ESC + "1"))
    s = F.make_valid_utf8(s)
    s = F.replace(s, F.lit("�"), F.lit(""))
    s = F.replace(s, F.lit(_ESC + "1"), F.lit("�"))
    s = F.replace(s, F.lit(_ESC + "0"), F.lit(_ESC))
    return F.regexp_replace(s, F.lit("\r\n?"), F.lit("\n"))


def _char_of(num: Column) -> Column:
    """Character of a numeric reference, with the HTML rules: out of range, NUL and
    surrogates give U+FFFD, non-characters and most controls are dropped."""
    bad = (num.isNull() | (num > 0x10FFFF) | (num == 0) | num.between(0xD800, 0xDFFF))
    dropped = (num.between(1, 8) | (num == 11) | num.between(14, 31) | num.between(127, 159)
               | num.between(0xFDD0, 0xFDEF) | (num % 65536).isin(65534, 65535))
    utf32 = F.decode(F.unhex(F.lpad(F.hex(num), 8, "0")), "UTF-32")
    return (F.when(bad, F.lit("�"))
             .when(dropped, F.lit(""))
             .when(num == 13, F.lit("\r"))
             .otherwise(utf32))


def _once(num: Column) -> Column:
    """Evaluate the code point once and map it to its character."""
    return F.transform(F.array(num), _char_of)[0]


def _unescape_piece(p: Column) -> Column:
    dec = F.regexp_extract(p, r"^&#([0-9]+);?", 1)
    digits = F.regexp_replace(dec, "^0+", "")
    dec_num = F.when(F.length(digits) > 8, F.lit(99999999)).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(0)))
    hx = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);?", 1)
    hx_num = F.when(F.length(F.regexp_replace(hx, "^0+", "")) > 7, F.lit(99999999)).otherwise(
        F.conv(hx, 16, 10).cast("bigint"))
    out = (F.when(p.rlike(r"^&#[0-9]+"),
                  F.concat(_once(dec_num), F.regexp_replace(p, r"^&#[0-9]+;?", "")))
            .when(p.rlike(r"^&#[xX][0-9a-fA-F]+"),
                  F.concat(_once(hx_num), F.regexp_replace(p, r"^&#[xX][0-9a-fA-F]+;?", ""))))
    full = F.try_element_at(_characters(), F.regexp_extract(p, r"^&([A-Za-z][A-Za-z0-9]*+);", 1))
    bare = f"^&({'|'.join(_BARE)})"
    return (out.when(full.isNotNull(), F.concat(full, F.regexp_replace(p, r"^&[A-Za-z0-9]++;", "")))
               .when(p.rlike(bare), F.concat(F.try_element_at(_characters(), F.regexp_extract(p, bare, 1)),
                                             F.regexp_replace(p, bare, "")))
               .otherwise(p))


def _characters() -> Column:
    """Map literal from reference name to characters."""
    return F.str_to_map(F.lit("\x01".join(f"{n}\x02{c}" for n, c in _NAMED.items())), F.lit("\x01"), F.lit("\x02"))


def unescape(c: Column) -> Column:
    """Decode numeric and named character references in a string."""
    pieces = F.split(c, r"(?=&)", -1)
    decoded = F.array_join(F.transform(pieces, _unescape_piece), "")
    return F.when(c.contains("&"), decoded).otherwise(c)


def _attr_value(a: Column) -> Column:
    raw = F.regexp_extract(a, ATTRIBUTE_VALUE_PATTERN, 1)
    has_eq = a.rlike(r"^[^\s/>][^\s/=>]*+\s*+=")
    quoted = raw.rlike(r"^(\"[^\"]*\"|'[^']*')$")
    v = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when(has_eq, unescape(v)).otherwise(F.lit(""))


def _named(attr: str):
    return lambda a: a["n"] == F.lit(attr)


def _token_parts(t: Column) -> Column:
    """First pass over a token: tag name, open-tag length and container flag."""
    name_tok = F.regexp_extract(t, TAG_NAME_PATTERN, 0)
    is_container = t.rlike(r"^(?i)<(script|style|title)[\s>]")
    open_len = F.when(is_container, F.length(F.regexp_extract(t, f"^<[A-Za-z]{_TAG_INSIDE}", 0))).otherwise(F.length(t))
    return F.struct(t.alias("t"),
                    F.lower(F.regexp_extract(t, TAG_NAME_PATTERN, 1)).alias("tag"),
                    F.length(name_tok).alias("name_len"),
                    open_len.alias("open_len"),
                    is_container.alias("c"))


def _with_attrs(p: Column) -> Column:
    """Second pass: parse attributes once, only for tags whose attributes are read."""
    attr_text = F.substring(p["t"], p["name_len"] + 1, p["open_len"] - p["name_len"])
    attrs = F.transform(
        F.regexp_extract_all(attr_text, F.lit(ATTRIBUTE_PATTERN), F.lit(0)),
        lambda a: F.struct(F.lower(F.regexp_extract(a, ATTRIBUTE_NAME_PATTERN, 1)).alias("n"),
                           _attr_value(a).alias("v")),
    )
    return F.struct(p["t"].alias("t"), p["tag"].alias("tag"), p["open_len"].alias("open_len"),
                    p["c"].alias("c"),
                    F.when(p["tag"].isin(*ATTRIBUTE_TAGS), attrs).alias("attrs"))


def _element(p: Column) -> Column:
    """Third pass: the element struct from the parsed parts."""
    tag = p["tag"]
    fields = [tag.alias("tag")]
    for out, attr in ELEMENT_ATTRIBUTES:
        last = F.try_element_at(F.filter(p["attrs"], _named(attr)), F.lit(-1))
        fields.append(last["v"].alias(out))
    body = F.substring(p["t"], p["open_len"] + 2, F.lit(1 << 30))
    text = (F.when(~p["c"], F.lit(None).cast("string"))
             .when(tag == "script", F.regexp_replace(body, r"(?is)</script\s*+>\z", ""))
             .when(tag == "style", F.regexp_replace(body, r"(?is)</style\s*+>\z", ""))
             .when(tag == "title",
                   unescape(F.regexp_replace(body, r"(?is)</title\s*+>\z", ""))))
    fields.append(text.alias("text"))
    return F.struct(*fields)


def page_elements(html: Column) -> Column:
    """Array of element structs of a page text, in document order.

    Built in three passes over the token array so that each token's tag name and
    attribute list are computed once, not once per field that reads them."""
    tokens = F.regexp_extract_all(html, F.lit(TOKEN_PATTERN), F.lit(0))
    kept = F.filter(tokens, lambda t: ~t.startswith("<!--") & t.contains(">"))
    return F.transform(F.transform(F.transform(kept, _token_parts), _with_attrs), _element)
