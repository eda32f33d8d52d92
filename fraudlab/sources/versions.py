"""Tables published in parts by records that are only ever added.

A table's folder holds data folders and ``_versions``, a small table of
records: which data folder holds a part of the table from a publication on.
Publishing writes the data first and adds its records in one file last, so a
stop at any moment leaves the earlier state readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "number bigint, part string, folder string"


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest data folder of each part; none if nothing has been published under ``root``."""
    try:
        rows = spark.read.schema(SCHEMA).parquet(f"{root.rstrip('/')}/_versions").orderBy("number").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return {r.part: r.folder for r in rows}


def publish_parts(spark: SparkSession, root: str, parts: dict[str, str]) -> None:
    """Let readers find each of ``parts`` in its folder from now on, all of them at once."""
    if not parts:
        return
    folder = f"{root.rstrip('/')}/_versions"
    last = 0
    if current_parts(spark, root):
        last = spark.read.schema(SCHEMA).parquet(folder).agg({"number": "max"}).first()[0]
    rows = [(last + 1, part, path) for part, path in parts.items()]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
