"""Global row numbering without funnelling the data through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned and sorted by Spark, each row takes
its position inside its partition from ``monotonically_increasing_id`` (which
counts rows within a partition), and a table with one row per partition
supplies the partition's starting offset. Only the per-partition row counts,
one number per partition, reach the driver (as in ``zipWithIndex``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.session import checkpoint_root

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def number_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    name: str = "line_no",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order_cols``.

    ``order_cols`` must order the rows totally (ties give an arbitrary but
    consistent numbering). The sorted rows are checkpointed so the ids stay
    fixed between the counting job and the numbering; the checkpoint goes to
    the session's checkpoint directory.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_rid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _PARTITION_SHIFT)
    # One (partition, rows) pair per partition: bounded by the partition count.
    counts = sorted(tuple(r) for r in ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for index, rows in counts:
        offsets.append((index, running))
        running += rows
    offset_table = df.sparkSession.createDataFrame(offsets, "_part bigint, _offset bigint")
    numbered = ordered.join(F.broadcast(offset_table), part == F.col("_part"))
    position = F.col("_rid").bitwiseAND(F.lit(_POSITION_MASK))
    return numbered.withColumn(name, F.col("_offset") + position + F.lit(start)).drop("_rid", "_part", "_offset")
