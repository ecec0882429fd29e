"""Genre list expressions over the raw pipe-separated genre field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.text import strip_low

GENRE_SEPARATOR = "[|]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_genres(c: Column | str, clean: bool = True) -> Column:
    """Split a raw genre field on '|'.

    With ``clean`` each piece is stripped of surrounding white space and empty
    pieces are dropped; otherwise every piece is kept exactly as split. Order
    and repeated genres are kept; a null field gives a null array.
    """
    pieces = F.split(_col(c), GENRE_SEPARATOR)
    if not clean:
        return pieces
    return F.filter(F.transform(pieces, strip_low), lambda g: g != F.lit(""))
