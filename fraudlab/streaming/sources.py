"""Streaming reads of the named tables: new files of a table arrive as micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlab import schemas
from fraudlab.sources.tables import table_path


# Files that one micro-batch takes in unless the caller says otherwise.
FILES_PER_TRIGGER = 64


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream with its fixed schema.

    The path is given as a pattern that matches the table's own name alone, so
    the table may be a single Parquet file or a folder of part files; files are
    taken oldest first.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
