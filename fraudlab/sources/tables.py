"""Typed reads of the named tables in a data folder.

Every table is one Parquet file or folder named ``<name>.parquet`` under the
folder the caller passes. Reads go through a fixed schema so types never
depend on what a particular file happens to carry, and so Spark prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlab import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def terminal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "terminal_profiles")


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def terminal_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compromised_terminals")


def customer_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "compromised_customers")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_csv")
