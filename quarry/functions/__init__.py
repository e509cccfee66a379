"""Column expressions shared by the operators."""

from quarry.functions.dates import strict_timestamp, weekday
from quarry.functions.text import (
    EARTHQUAKE_KEYWORDS,
    contains_any,
    field_count,
    java_trim,
    lower_chars,
    ngrams_of,
    null_text,
    padded_count_line,
    significant,
    space_tokens,
    terms,
    words,
)
from quarry.functions.titles import parse_title, title_key

__all__ = [
    "EARTHQUAKE_KEYWORDS", "contains_any", "field_count", "java_trim", "lower_chars", "ngrams_of",
    "null_text", "padded_count_line", "significant", "space_tokens", "terms", "words",
    "strict_timestamp", "weekday", "parse_title", "title_key",
]
