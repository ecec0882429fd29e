"""Parallelism for CPU-heavy row work on inputs that arrive in few partitions.

A Parquet file splits only at row-group boundaries, so a table of a few small
files scans as a few tasks however many cores there are. Work that is heavy
per row (tokenizing long texts, parsing lines) would then run on a few cores.
:func:`spread` deals the rows round-robin over the session's default
parallelism in that case only; a large input, already split into many
partitions, is left as it is and not shuffled.

Call it on a table as read (the jobs do): counting the partitions of a frame
that already contains a shuffle would run that shuffle first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least ``defaultParallelism`` partitions (round-robin only when it has fewer).

    A stream is returned unchanged: each micro-batch is planned on its own.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
