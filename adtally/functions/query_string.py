"""Column expressions that read report parameters out of raw request URLs.

The server reads a query string the way a web framework does: split on '&', skip empty pairs,
split each pair at the first '=' (a bare name has the empty value), then percent-decode names and
values with '+' as a space. Text holding an invalid escape (``%zz``) or an escape that is not
UTF-8 (``%E9``) is kept as written, apart from '+'. Everything is a higher-order function over
an array of pairs, so a request is parsed inside one row without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_METHOD = "POST"
# The report route, compared in lower case; a trailing slash is allowed.
REPORT_PATHS = ("/reports/report", "/reports/report/")

_REPLACEMENT_CHAR = "�"


def url_path(url: Column) -> Column:
    """The url before the first '?', as logged."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The text after the first '?', or null when the url has no query."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, url.substr(pos + 1, F.length(url)))


def is_report_route(method: Column, path: Column) -> Column:
    return (method == F.lit(REPORT_METHOD)) & F.lower(path).isin(*REPORT_PATHS)


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes with '+' as space; keep the text (with '+' as space) when an escape is
    invalid or does not form UTF-8.

    A decoder replaces bytes that are not UTF-8 with U+FFFD, so the decoding is rejected when it
    holds more replacement characters than the text holds literally or as the escaped UTF-8 form
    of U+FFFD itself (%EF%BF%BD).
    """
    spaced = F.replace(text, F.lit("+"), F.lit(" "))
    decoded = F.call_function("try_url_decode", spaced)
    expected = F.regexp_count(spaced, F.lit(_REPLACEMENT_CHAR)) + F.regexp_count(
        spaced, F.lit("(?i)%EF%BF%BD")
    )
    genuine = F.regexp_count(decoded, F.lit(_REPLACEMENT_CHAR)) == expected
    return F.when(decoded.isNotNull() & genuine, decoded).otherwise(spaced)


def query_pairs(query: Column) -> Column:
    """array<struct<name, value>> of decoded pairs in query order; empty pairs are skipped."""
    raw = F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: p != "")

    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, p.substr(F.lit(1), eq - 1)).otherwise(p)
        value = F.when(eq > 0, p.substr(eq + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(percent_decode(name).alias("name"), percent_decode(value).alias("value"))

    return F.transform(raw, pair)


def values_of(pairs: Column, name: str) -> Column:
    """Decoded values of one parameter name (exact case), in query order."""
    return F.transform(F.filter(pairs, lambda p: p["name"] == F.lit(name)), lambda p: p["value"])


def has_bracket_form(pairs: Column, name: str) -> Column:
    """True when the parameter is written as name[...] (an array or object in the framework)."""
    return F.exists(pairs, lambda p: p["name"].startswith(name + "["))
