"""Text column expressions. All are built-in Spark expressions (JVM side,
whole-stage codegen), never Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"
# A search term: a maximal run of Unicode letters or digits (categories L and N).
TERM_PATTERN = r"[\p{L}\p{N}]+"
# Trimming removes every character up to U+0020 at both ends (control
# characters included), unlike Spark's trim, which removes only spaces.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Earthquake keywords matched as lower-case substrings by the alert jobs.
EARTHQUAKE_KEYWORDS = ("terremoto", "temblor", "sismo", "quake")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Trim all characters up to U+0020 from both ends."""
    return F.regexp_replace(col_of(c), _EDGE_CONTROL, "")


def lower_chars(c) -> Column:
    """Lower-case character by character, independent of locale and context.

    Spark's ``lower`` follows string-level rules that turn a word-final capital
    sigma into a final sigma and capital dotted I into two characters; mapping
    those two first gives the per-character result.
    """
    return F.lower(F.translate(col_of(c), "Σİ", "σi"))


def words(c) -> Column:
    """Array of lower-cased letter runs of a text column (empty for null)."""
    runs = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(runs, lambda w: lower_chars(w))


def terms(c) -> Column:
    """Array of lower-cased letter-or-digit runs; the search analyzer."""
    runs = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.transform(runs, lambda w: lower_chars(w))


def space_tokens(c, keep_trailing: bool = True) -> Column:
    """Split at every single space.

    ``keep_trailing=True`` keeps empty tokens everywhere (an empty line gives
    one empty token). ``keep_trailing=False`` drops empty tokens at the end of
    the line, so an all-space line gives none while an empty line still gives
    one empty token.
    """
    line = col_of(c)
    if keep_trailing:
        return F.split(line, " ", -1)
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def ngrams_of(tokens, n: int) -> Column:
    """All runs of ``n`` consecutive tokens of an array, joined by one space.

    Gives ``max(size - n + 1, 0)`` elements.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    arr = col_of(tokens)
    count = F.size(arr) - n + 1
    idx = F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))
    grams = F.transform(idx, lambda i: F.array_join(F.slice(arr, i + 1, n), " "))
    return F.when(count >= 1, grams).otherwise(F.array().cast("array<string>"))


def contains_any(c, keywords=EARTHQUAKE_KEYWORDS) -> Column:
    """True when the per-character lower-cased text contains any keyword."""
    low = lower_chars(c)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(k.lower())
    return F.coalesce(cond, F.lit(False))


def padded_count_line(count, value) -> Column:
    """Ten-digit zero-padded count, a tab, then the value; longer counts are kept whole."""
    return F.format_string("%010d\t%s", col_of(count), col_of(value))


def null_text(c, marker: str = "NULL") -> Column:
    """Turn a textual missing-value marker into a SQL NULL."""
    v = col_of(c)
    return F.when(v == marker, F.lit(None).cast("string")).otherwise(v)


def field_count(line, sep: str = "\t") -> Column:
    """Number of ``sep``-separated fields, not counting trailing empty fields.

    An empty line has one field; a line made only of separators has none.
    """
    c = col_of(line)
    stripped = F.regexp_replace(c, f"{sep}+\\z", "")
    return (F.when(c == "", F.lit(1))
            .when(stripped == "", F.lit(0))
            .otherwise(F.size(F.split(stripped, sep, -1))))


def significant(c, digits: int = 9) -> Column:
    """Round a double to ``digits`` significant digits (half-up), for stable ordering."""
    return F.format_string(f"%.{digits - 1}e", col_of(c)).cast("double")
