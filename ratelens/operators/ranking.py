"""Ranking operators: top-k per group, the single best row, and all rows at the maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.reuse import materialize


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_name: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group in the given order; ties at the cut are not kept.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` on
    every map task, so each task ships at most ``k`` rows per group to the
    final ranking and a large group never reaches one task whole.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    rank = F.row_number().over(window)
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= k)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name)
    return ranked.drop("_rank")


def best_row(df: DataFrame, order_cols: Sequence[Column]) -> DataFrame:
    """The first row in the given order, or no row for an empty input.

    Planned as a distributed top-1: each task keeps its own best row.
    """
    return df.orderBy(*order_cols).limit(1)


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the maximum over the whole input (ties kept).

    The input (usually an aggregate) is materialized once; the maximum is a
    scalar subquery over it, computed by a distributed aggregate.
    """
    rows = materialize(df)
    top = rows.agg(F.max(measure)).scalar()
    return rows.where(F.col(measure) == top)
