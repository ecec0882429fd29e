"""Column expressions used by the plans; every one is a built-in Spark expression."""
from ratelens.functions.genres import split_genres
from ratelens.functions.numbers import (
    format_half_even,
    format_half_up,
    parse_double,
    parse_int,
    parse_long,
)
from ratelens.functions.text import (
    drop_bom,
    drop_trailing_cr,
    is_blank,
    is_word,
    split_pieces,
    strip_low,
    tokenize,
    word_tokens,
)
from ratelens.functions.time import utc_date, utc_year

__all__ = [
    "drop_bom",
    "drop_trailing_cr",
    "format_half_even",
    "format_half_up",
    "is_blank",
    "is_word",
    "parse_double",
    "parse_int",
    "parse_long",
    "split_genres",
    "split_pieces",
    "strip_low",
    "tokenize",
    "utc_date",
    "utc_year",
    "word_tokens",
]
