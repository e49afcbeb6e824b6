"""Fixed names, orders and types of the tables.

Column order is part of the semantics: correlation pruning keeps the earlier of two
correlated columns, and the written CSV files use these orders.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 listed attributes in their documented order, with their types.
# The misspellings are the real column names of the source list.
ATTRIBUTES: list[tuple[str, T.DataType]] = [
    ("URLLength", T.LongType()),
    ("Domain", T.StringType()),
    ("DomainLength", T.LongType()),
    ("IsDomainIP", T.IntegerType()),
    ("TLD", T.StringType()),
    ("URLSimilarityIndex", T.DoubleType()),
    ("CharContinuationRate", T.DoubleType()),
    ("TLDLegitimateProb", T.DoubleType()),
    ("URLCharProb", T.DoubleType()),
    ("TLDLength", T.LongType()),
    ("NoOfSubDomain", T.LongType()),
    ("HasObfuscation", T.IntegerType()),
    ("NoOfObfuscatedChar", T.LongType()),
    ("ObfuscationRatio", T.DoubleType()),
    ("NoOfLettersInURL", T.LongType()),
    ("LetterRatioInURL", T.DoubleType()),
    ("NoOfDegitsInURL", T.LongType()),
    ("DegitRatioInURL", T.DoubleType()),
    ("NoOfEqualsInURL", T.LongType()),
    ("NoOfQMarkInURL", T.LongType()),
    ("NoOfAmpersandInURL", T.LongType()),
    ("NoOfOtherSpecialCharsInURL", T.LongType()),
    ("SpacialCharRatioInURL", T.DoubleType()),
    ("IsHTTPS", T.IntegerType()),
    ("LineOfCode", T.LongType()),
    ("LargestLineLength", T.LongType()),
    ("HasTitle", T.IntegerType()),
    ("Title", T.StringType()),
    ("DomainTitleMatchScore", T.DoubleType()),
    ("URLTitleMatchScore", T.DoubleType()),
    ("HasFavicon", T.IntegerType()),
    ("Robots", T.IntegerType()),
    ("IsResponsive", T.IntegerType()),
    ("NoOfURLRedirect", T.LongType()),
    ("NoOfSelfRedirect", T.LongType()),
    ("HasDescription", T.IntegerType()),
    ("NoOfPopup", T.LongType()),
    ("NoOfiFrame", T.LongType()),
    ("HasExternalFormSubmit", T.IntegerType()),
    ("HasSocialNet", T.IntegerType()),
    ("HasSubmitButton", T.IntegerType()),
    ("HasHiddenFields", T.IntegerType()),
    ("HasPasswordField", T.IntegerType()),
    ("Bank", T.IntegerType()),
    ("Pay", T.IntegerType()),
    ("Crypto", T.IntegerType()),
    ("HasCopyrightInfo", T.IntegerType()),
    ("NoOfImage", T.LongType()),
    ("NoOfCSS", T.LongType()),
    ("NoOfJS", T.LongType()),
    ("NoOfSelfRef", T.LongType()),
    ("NoOfEmptyRef", T.LongType()),
    ("NoOfExternalRef", T.LongType()),
]
ATTRIBUTE_NAMES: list[str] = [n for n, _ in ATTRIBUTES]
TEXT_ATTRIBUTES: list[str] = [n for n, t in ATTRIBUTES if isinstance(t, T.StringType)]
NUMERIC_ATTRIBUTES: list[str] = [n for n, t in ATTRIBUTES if not isinstance(t, T.StringType)]

URL_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("URL", T.StringType(), True),
        T.StructField("label", T.IntegerType(), False),
    ]
    + [T.StructField(n, t, True) for n, t in ATTRIBUTES]
)

# Attributes suspected of leaking the label; removed before model fitting.
SUSPECT_ATTRIBUTES: list[str] = [
    "URLSimilarityIndex", "DomainTitleMatchScore", "URLTitleMatchScore",
    "IsResponsive", "Robots", "Title", "HasTitle", "HasDescription",
    "HasCopyrightInfo", "HasSocialNet", "IsHTTPS", "HasSubmitButton",
    "NoOfJS", "NoOfOtherSpecialCharsInURL", "SpacialCharRatioInURL",
    "LetterRatioInURL", "HasFavicon", "URLCharProb", "NoOfImage", "NoOfExternalRef",
    "NoOfCSS", "Domain", "NoOfiFrame",
]

# The 42 extracted page features in output order, with their types.
URL_FEATURES: list[tuple[str, T.DataType]] = [
    ("num_subdomains", T.LongType()),
    ("is_ip_address", T.IntegerType()),
    ("has_at_symbol", T.IntegerType()),
    ("has_hyphen_in_domain", T.IntegerType()),
    ("num_digits_in_url", T.LongType()),
    ("double_slash_redirect", T.IntegerType()),
    ("https_in_url", T.IntegerType()),
    ("uses_shortening_service", T.IntegerType()),
]
SCRIPT_FLAGS: list[tuple[str, str | None]] = [
    # (column, substring tested in the joined inline script code); None is a pattern test
    ("has_eval", "eval("),
    ("has_escape", "escape("),
    ("has_obfuscation", None),
    ("has_unescape", "unescape("),
    ("has_exec", "exec("),
    ("uses_document_cookie", "document.cookie"),
    ("uses_window_location", "window.location"),
    ("uses_settimeout", "setTimeout("),
    ("uses_setinterval", "setInterval("),
    ("uses_prompt", "prompt("),
    ("uses_alert", "alert("),
    ("uses_confirm", "confirm("),
]
FEATURES: list[tuple[str, T.DataType]] = (
    URL_FEATURES
    + [
        ("num_iframe_tags", T.LongType()),
        ("num_embed_tags", T.LongType()),
        ("num_object_tags", T.LongType()),
        ("num_form_tags", T.LongType()),
        ("num_anchor_tags", T.LongType()),
        ("num_external_resources", T.LongType()),
        ("external_forms", T.LongType()),
    ]
    + [(n, T.IntegerType()) for n, _ in SCRIPT_FLAGS]
    + [
        ("num_meta_tags", T.LongType()),
        ("has_meta_refresh", T.IntegerType()),
        ("has_meta_keywords", T.IntegerType()),
        ("num_images", T.LongType()),
        ("num_external_images", T.LongType()),
        ("num_data_images", T.LongType()),
        ("ssl_certificate_issuer", T.StringType()),
        ("is_cert_verified", T.IntegerType()),
        ("content_length", T.LongType()),
        ("num_links", T.LongType()),
        ("num_internal_links", T.LongType()),
        ("has_login_form", T.IntegerType()),
        ("has_meta_redirect", T.IntegerType()),
        ("num_emails_in_page", T.LongType()),
        ("page_title_length", T.LongType()),
    ]
)
FEATURE_NAMES: list[str] = [n for n, _ in FEATURES]

# Crawler identity used for robots.txt decisions.
USER_AGENT = "MyPhishingDetectorBot/1.0"

# Hosts of URL shortening services; a domain containing any of them is flagged.
SHORTENERS = ["bit.ly", "goo.gl", "tinyurl.com", "ow.ly", "t.co"]

# Issuer organisations whose certificates count as verified (exact match).
TRUSTED_ISSUERS = ["Let's Encrypt", "DigiCert"]

CRAWLED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("body", T.BinaryType(), True),
    ]
)
ROBOTS_FILES_SCHEMA = T.StructType(
    [
        T.StructField("origin", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
ISSUER_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
TLS_CERTS_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType(), False),
        T.StructField("observed_at", T.TimestampType(), False),
        T.StructField("handshake_ok", T.BooleanType(), False),
        T.StructField("issuer", ISSUER_TYPE, True),
    ]
)
