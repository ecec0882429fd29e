"""Tab-separated text tables without header or quoting, read back exactly.

A field that holds a tab, a line break or a backslash cannot be written as is
into unquoted tab-separated text, so those characters are escaped with a
backslash (``\\t``, ``\\n``, ``\\r``, ``\\\\``) and a null field is written as
``\\N``. Every other character, including spaces, is written unchanged, so a
plain field reads exactly as it was stored. Encoding and decoding are
built-in column expressions; files are written and read by Spark in parallel
and the reader takes every part file of the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARK = "\\N"
_ESCAPES = (("\t", "t"), ("\n", "n"), ("\r", "r"))


def encode_field(c: Column) -> Column:
    """Escape one string field for tab-separated text; null becomes ``\\N``.

    Fields without a character to escape (nearly all) are written as they are.
    """
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, letter in _ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit("\\" + letter))
    plain = ~c.rlike(r"[\\\t\n\r]")
    return F.when(c.isNull(), F.lit(NULL_MARK)).when(plain, c).otherwise(out)


def decode_field(c: Column) -> Column:
    """Undo :func:`encode_field`.

    The text is cut at escaped backslashes first, so every backslash left in a
    piece starts an escape; the pieces are decoded and joined with a single
    backslash.
    """

    def unescape(piece: Column) -> Column:
        out = piece
        for raw, letter in _ESCAPES:
            out = F.replace(out, F.lit("\\" + letter), F.lit(raw))
        return out

    pieces = F.split(c, r"\\\\")
    decoded = F.array_join(F.transform(pieces, unescape), "\\")
    return F.when(c == F.lit(NULL_MARK), F.lit(None)).when(~c.contains("\\"), c).otherwise(decoded)


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row, fields escaped and joined by tabs."""
    fields = [encode_field(F.col(f.name).cast("string")) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Write ``df`` as tab-separated text files; fails if ``path`` exists."""
    to_tsv_lines(df).write.mode("errorifexists").text(path)


def from_tsv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``value`` lines written by :func:`to_tsv_lines` into ``schema``."""
    split = lines.select(F.split(F.col("value"), "\t").alias("_fields"))
    cols = [
        decode_field(F.get(F.col("_fields"), i)).cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return split.select(*cols)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every part file under ``path`` written by :func:`write_tsv`."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return from_tsv_lines(lines, schema)
