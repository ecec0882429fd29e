"""Storing an intermediate result as a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratelens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared work folder, and read from there.

    Later stages survive lost executors without running the earlier ones again. Unlike a
    checkpoint, the table is planned by its true size, which matters when a loop joins it again and again.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
