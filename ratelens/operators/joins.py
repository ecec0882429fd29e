"""Join helpers.

Dimension tables that grow with the data (movies, users) are joined with a
plain equi-join: Spark broadcasts them while their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge
join, which adaptive execution splits when a key is skewed. Only tables with
a proven size bound are broadcast by hint, and only after the bound is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.session import checkpoint_root

# Default upper bound on rows for an explicitly broadcast table.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked so the join falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Most keys a hot-key split may route around the shuffle (their dimension rows are broadcast).
MAX_HOT_KEYS = 200_000


def hot_share(spark, min_share: float | None = None) -> float:
    """Share of fact rows that makes a key hot.

    By default a key is hot when it holds more than one shuffle partition's
    worth of rows (``1 / spark.sql.shuffle.partitions``), so every key left
    to the shuffle fits a task; at most :data:`MAX_HOT_KEYS` keys qualify.
    """
    if min_share is not None:
        return min_share
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1.0 / partitions, 1.0 / MAX_HOT_KEYS)


# Fact rows inspected to find hot keys; larger facts are sampled down to about this many.
HOT_KEY_SAMPLE_ROWS = 2_000_000


def hot_key_table(fact: DataFrame, key: str, min_share: float, sample_rows: int | None = None) -> DataFrame:
    """Keys holding about ``min_share`` or more of the fact rows, as a small checkpointed table.

    The keys are found in a sample of about ``sample_rows`` rows (default
    :data:`HOT_KEY_SAMPLE_ROWS`; all rows when the fact is smaller); a key qualifies when its sampled count reaches
    half of what ``min_share`` would give, so keys near the threshold are
    kept. At most ``2 / min_share`` keys can qualify. The set only decides
    which rows bypass the shuffle: every fact row is joined either way, so the
    join result never depends on the sample.
    """
    checkpoint_root(fact.sparkSession)
    sample_rows = HOT_KEY_SAMPLE_ROWS if sample_rows is None else sample_rows
    total = fact.count()
    fraction = min(1.0, sample_rows / max(total, 1))
    keyed = fact.select(key).where(F.col(key).isNotNull())
    sampled = keyed if fraction >= 1.0 else keyed.sample(fraction=fraction, seed=1)
    threshold = 0.5 * min_share * total * fraction
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= F.lit(max(threshold, 1.0))).select(key).checkpoint(eager=True)


def hot_keys(fact: DataFrame, key: str, min_share: float) -> list:
    """The hot keys as a list (at most ``1 / min_share`` values)."""
    return [r[0] for r in hot_key_table(fact, key, min_share).collect()]


def split_hot_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    min_share: float | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a fact table to a dimension unique on ``key``, routing hot keys around the shuffle.

    Fact rows of hot keys (see :func:`hot_share`) join a broadcast of just
    those keys' dimension rows; the remaining rows take the ordinary shuffled
    join, in which no key holds more than a partition's worth of rows. The
    result is the same as ``fact.join(dim, key, how)`` for ``how`` in inner /
    left / left_semi / left_anti. Hot keys are looked for in ``keys_from``, if given: where ``fact`` is itself the
    result of a join, that is the table it came from, so that the first join doesn't run twice.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a hot-key split: {how}")
    hot = hot_key_table(fact if keys_from is None else keys_from, key, hot_share(fact.sparkSession, min_share))
    if hot.isEmpty():
        return fact.join(dim, key, how)
    hot_b = F.broadcast(hot)
    hot_dim = F.broadcast(dim.join(hot_b, key, "left_semi"))
    hot_part = fact.join(hot_b, key, "left_semi").join(hot_dim, key, how)
    cold_dim = dim.join(hot_b, key, "left_anti")
    cold_part = fact.join(hot_b, key, "left_anti").join(cold_dim, key, how)
    return hot_part.unionByName(cold_part)


def broadcast_by_size(df: DataFrame) -> bool:
    """Whether Spark broadcasts ``df`` in a join by itself: its estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimate <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


# Rows up to which a narrow dimension projection is broadcast for a row-level join.
DIMENSION_BROADCAST_MAX_ROWS = 500_000


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int | None = None,
    min_share: float | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Row-level join of a fact table to a dimension unique on ``key``.

    A dimension that Spark broadcasts by its size is joined as it is: no fact row is shuffled, so hot keys need no search and
    ``fact`` is read once. So is one of at most ``max_broadcast_rows`` rows (checked by a bounded
    count), which is marked for broadcast. A larger one is joined
    with :func:`split_hot_join`: keys holding more than a partition's worth
    of fact rows (or of rows of ``keys_from``) bypass the shuffle, so no key can overload a task.
    With ``max_broadcast_rows`` 0, any dimension is joined that way.
    """
    limit = DIMENSION_BROADCAST_MAX_ROWS if max_broadcast_rows is None else max_broadcast_rows
    if limit > 0 and broadcast_by_size(dim):
        return fact.join(dim, key, how)
    if dim.limit(limit + 1).count() <= limit:
        return fact.join(F.broadcast(dim), key, how)
    return split_hot_join(fact, dim, key, how, min_share, keys_from)
