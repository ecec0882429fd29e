"""Loading the typed source tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes
the columns a plan uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLE = "landed_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))
