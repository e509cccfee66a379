"""The credit-list title grammar as column expressions.

A title string looks like ``Name (1999/II) (TV)  [Role]  <3>`` for films and
``"Show" (1999) (mini) {Episode (#1.2)}  [Role]  <3>`` for television. The
year token is the last ``(YYYY[/ROMAN])``; failing that the first ``(????``
through the next ``)`` (unknown year); failing both the string has no title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_of, java_trim

# A bracketed release year, optionally followed by a slash and a Roman numeral.
YEAR_TOKEN = r"\([12][890]\d{2}/?[IVX]*\)"
# The unknown-year marker, up to the next closing parenthesis.
UNKNOWN_YEAR_TOKEN = r"\(\?\?\?\?[^)]*\)"

TITLE_TYPES = ("THEATRICAL_MOVIE", "TV_MOVIE", "VIDEO_MOVIE", "VIDEO_GAME", "TV_SERIES", "TV_MINI_SERIES")

TITLE_FIELDS = ("title", "year", "num", "type", "episode", "billing", "role")


def _first_between(text: Column, open_: str, close: str) -> Column:
    """Text inside the first ``open_`` and the next ``close`` after it, else null."""
    o, c = "\\" + open_, "\\" + close
    pattern = f"{o}([^{c}]*){c}"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def parse_title(c) -> Column:
    """Parse a title string into a struct of ``TITLE_FIELDS``; null when it has no year token."""
    t = java_trim(col_of(c))
    tv = t.startswith('"')
    # A greedy prefix makes the match the last year token.
    known_prefix = F.regexp_extract(t, f"(?s)^(.*)({YEAR_TOKEN})", 1)
    known_token = F.regexp_extract(t, f"(?s)^(.*)({YEAR_TOKEN})", 2)
    unknown_prefix = F.regexp_extract(t, f"(?s)^(.*?)({UNKNOWN_YEAR_TOKEN})", 1)
    unknown_token = F.regexp_extract(t, f"(?s)^(.*?)({UNKNOWN_YEAR_TOKEN})", 2)
    known = known_token != ""
    token = F.when(known, known_token).otherwise(unknown_token)
    start = F.when(known, F.length(known_prefix)).otherwise(F.length(unknown_prefix)) + 1
    has_token = token != ""

    name = F.substring(t, F.lit(1), start - 2)
    # Television titles also lose their surrounding quotes.
    name = F.when(tv, F.substring(name, F.lit(2), F.length(name) - 2)).otherwise(name)
    details = F.substring(t, start + F.length(token), F.length(t) + 1)
    ttype = (F.when(tv & t.contains("(mini"), F.lit("TV_MINI_SERIES"))
             .when(tv, F.lit("TV_SERIES"))
             .when(details.contains("(TV)"), F.lit("TV_MOVIE"))
             .when(details.contains("(V)"), F.lit("VIDEO_MOVIE"))
             .when(details.contains("(VG)"), F.lit("VIDEO_GAME"))
             .otherwise(F.lit("THEATRICAL_MOVIE")))
    year = F.when(known, F.substring(token, 2, 4).cast("int"))
    num = F.when(token.contains("/"), F.regexp_extract(token, r"/([^)]*)\)", 1))
    episode = F.when(tv, _first_between(details, "{", "}"))
    billing = _first_between(details, "<", ">")
    billing = F.when(billing.rlike(r"^[+-]?\d+$"), billing.try_cast("int"))
    role = _first_between(details, "[", "]")
    parsed = F.struct(name.alias("title"), year.alias("year"), num.alias("num"), ttype.alias("type"),
                      episode.alias("episode"), billing.alias("billing"), role.alias("role"))
    return F.when(has_token, parsed)


def title_key(title="title", year="year", num="num", sep: str = "##") -> Column:
    """``title##year##num`` with a missing num written ``null`` and unknown year ``-1``."""
    return F.concat_ws(sep, F.coalesce(col_of(title), F.lit("null")),
                       F.coalesce(col_of(year).cast("string"), F.lit("-1")),
                       F.coalesce(col_of(num), F.lit("null")))
