"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a target number of words: the total times ``share``, dealt
out by the sources' weights, but never more than ``most`` times what the
source has; what a full source cannot take goes to the others. Within a source
each document is expected ``target / source size`` times. The prefix sum of
these expectations runs over the source's documents from short to long, starts
at a random offset, and a document is taken once for each whole number that
its step crosses. Short to long keeps the taken words near the target, and the
offset is the best of a few seeded ones, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.operators.reuse import materialize
from ratelens.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
OFFSETS = 16
_IDS_PER_PARTITION = 1 << 33


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's position (from 1) in the given order, and store the rows as a checkpoint.

    Spark sorts by range, so no task holds more than its range; only one row count a partition is summed up in one place.
    """
    rows = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.floor(F.col("_id") / _IDS_PER_PARTITION)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    position = F.col("_start") + F.col("_id") % _IDS_PER_PARTITION + 1
    return rows.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, position).drop("_id", "_part", "_start")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Targets are ``least(most * size, level * weight)``; the level rises until they add up to ``share`` of all sizes.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    ceiling = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        is_full = ceiling <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.count(F.when(is_full, 1)),
            F.coalesce(F.sum(F.when(is_full, ceiling)), F.lit(0.0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        if row[0] == full or not row[2]:
            return sources.withColumn("target", F.least(ceiling, F.lit(level) * F.col("weight")) if row[2] else ceiling)
        full, level = row[0], (share * total - row[1]) / row[2]


def plan_mix(
    docs: DataFrame, size: Column, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How often each document is taken.

    ``docs`` needs ``doc_id`` and ``source``; ``weights`` has a positive ``weight`` for each ``source``, null included.
    Returns a row for each document: ``doc`` (its columns as a struct, so their names never clash), ``size``,
    ``source_size``, ``target`` (both of its source) and ``copies``. Documents of size 0 are drawn like others and add
    no words; a source of only such documents is left out. Repeated rows count as documents of their own, null ids sort
    first, and empty tables give no rows.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), size.cast("long").alias("size"))
    source = F.col("doc.source")
    rows = numbered(rows, [source.isNull(), source, F.col("size"), F.col("doc.doc_id")], "_place")
    sources = rows.groupBy(source.alias("_source")).agg(
        F.sum("size").alias("source_size"), (F.min("_place") - 1).alias("_before")
    )
    weights = weights.select(F.col("source").alias("_weighed"), F.col("weight").cast("double").alias("weight"))
    sources = materialize(sources.join(weights, F.col("_source").eqNullSafe(F.col("_weighed"))).drop("_weighed"))
    sources = source_targets(sources, share, most).withColumn(
        "_rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    joined = rows.join(sources, source.eqNullSafe(F.col("_source")))

    def copies(offset: Column) -> Column:
        place = F.col("_place") - F.col("_before")
        return F.floor(offset + F.col("_rate") * place) - F.floor(offset + F.col("_rate") * (place - 1))

    def offset(i: int) -> Column:  # odd multiples of 1/2048 add to whole numbers without rounding
        return (F.pmod(F.xxhash64(F.col("_source"), F.lit(seed), F.lit(i)), F.lit(1024)) * 2 + 1) / F.lit(2048.0)

    taken = joined.groupBy("_source").agg(
        F.first("target").alias("_target"), *[F.sum(F.col("size") * copies(offset(i))).alias(f"_{i}") for i in range(OFFSETS)]
    )
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("_target")).alias("off"), offset(i).alias("at")) for i in range(OFFSETS)])
    )
    chosen = taken.select(F.col("_source").alias("_chosen"), nearest["at"].alias("_offset"))
    sources = materialize(sources.join(chosen, F.col("_source").eqNullSafe(F.col("_chosen"))))
    return rows.join(sources, source.eqNullSafe(F.col("_source"))).select(
        "doc", "size", "source_size", "target", copies(F.col("_offset")).alias("copies")
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights that repeat a cycle over the sources in code point order, null last."""
    sources = numbered(docs.select("source").distinct(), [F.col("source").isNull(), F.col("source")], "_nth")
    pick = reduce(lambda rest, i: F.when((F.col("_nth") - 1) % len(cycle) == i, F.lit(cycle[i])).otherwise(rest), range(len(cycle)), F.lit(None))
    return sources.select("source", pick.cast("double").alias("weight"))


def mixed_documents(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it."""
    plan = plan_mix(docs, word_count(docs["text"]), weights, share, most)
    taken = plan.where(F.col("copies") > 0).select(F.explode(F.array_repeat("doc", F.col("copies").cast("int"))).alias("doc"))
    return taken.select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``, how many words a mix of all sources takes from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    plan = plan_mix(sized, F.col("words"), cyclic_weights(docs))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
