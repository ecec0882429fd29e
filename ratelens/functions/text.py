"""Text column expressions: field stripping, blank-line tests and review tokenizing.

All functions return native Spark ``Column`` expressions so they run inside
whole-stage code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020 (space, tab, CR, other controls); this is
# what "white space" means for the delimited input files.
_LOW_CHARS = r"[\x00-\x20]"

# Characters that separate review tokens: space, double quote, comma,
# parentheses and asterisk. Tabs and other punctuation stay inside tokens.
TOKEN_DELIMITERS = ' ",()*'
# For words separated by white space alone.
WHITE_SPACE = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_low(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (unlike ``trim``, tabs and CR go too)."""
    return F.regexp_replace(_col(c), rf"^{_LOW_CHARS}+|{_LOW_CHARS}+\z", "")


def drop_bom(c: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(c), "^\ufeff", "")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def is_blank(c: Column | str) -> Column:
    """True when a line is empty or holds only characters up to U+0020."""
    return _col(c).rlike(rf"^{_LOW_CHARS}*\z")


def delimiter_class(delimiters: str = TOKEN_DELIMITERS) -> str:
    """A regex character class matching one or more of ``delimiters``."""
    escaped = "".join("\\" + ch if ch in r"\]^-[" else ch for ch in delimiters)
    return f"[{escaped}]+"


def split_pieces(c: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Lower-case a text character by character and split it at the delimiters; empty pieces are kept.

    Lower-casing whole strings turns a capital sigma at a word's end into another letter, and a dotted capital I into two.
    """
    return F.split(F.lower(F.translate(_col(c), "\u0130\u03a3", "i\u03c3")), delimiter_class(delimiters))


def tokenize(c: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Lower-case a text and split it into tokens, dropping empty pieces.

    A null text gives a null array, which ``explode`` turns into no rows.
    """
    return F.filter(split_pieces(c, delimiters), lambda w: w != F.lit(""))


def is_word(c: Column | str) -> Column:
    """True for a token holding at least one Unicode letter and no Unicode number."""
    col = _col(c)
    return col.rlike(r"\p{L}") & ~col.rlike(r"\p{N}")


def word_tokens(c: Column | str, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Tokens of a text that pass :func:`is_word`, in text order, repeats kept."""
    return F.filter(tokenize(c, delimiters), is_word)
