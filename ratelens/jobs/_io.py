"""Storing job outputs in the shared work folder and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelens.session import work_path
from ratelens.sources.reports import write_report
from ratelens.sources.tsv import read_tsv, write_tsv


def stored_tsv(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as tab-separated text in a fresh folder and return the rows read back."""
    path = work_path(spark, name)
    schema: StructType = df.schema
    write_tsv(df, path)
    return read_tsv(spark, path, schema)


def stored_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder and return it read back."""
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stored_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    """Write an assembled ``(line_no, line)`` report as an ordered text folder; return the report."""
    write_report(report, work_path(spark, name), sorted_already=True)
    return report
