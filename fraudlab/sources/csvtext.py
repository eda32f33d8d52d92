"""CSV text layout of payment tables, and the scans and sinks that read and write it.

Lines carry the payment columns in order, joined by single commas, with no
quotes or spaces. Timestamps are written like ``2021-12-08T12:00:00.000Z``
(the wall-clock value with a literal ``Z``), integers in plain decimal,
doubles in the JVM's shortest round-trip form (``57.23``, ``5.4E-4``), and a
null as an empty field. Reading the lines back with the typed schema gives
the rows back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlab import schemas

# Timestamp layout of payment CSV files.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

CSV_OPTIONS = {"timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT}


def format_field(c: Column, data_type) -> Column:
    if isinstance(data_type, type(schemas.PAYMENTS["TX_DATETIME"].dataType)):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def format_lines(df: DataFrame, schema) -> Column:
    """One CSV text line per row for the columns of ``schema``."""
    return F.concat_ws(",", *[format_field(F.col(f.name), f.dataType) for f in schema.fields])


def header_line(schema) -> str:
    return ",".join(f.name for f in schema.fields)


def payment_lines(tx: DataFrame) -> DataFrame:
    """The payment table as headerless CSV text lines (column ``line``)."""
    return tx.select(format_lines(tx, schemas.PAYMENTS).alias("line"))


def labelled_lines(labelled: DataFrame) -> DataFrame:
    """Labelled payments as CSV text: one header line (``is_header`` true), then one line per row."""
    spark = labelled.sparkSession
    header = spark.range(1).select(F.lit(True).alias("is_header"), F.lit(header_line(schemas.LABELLED_PAYMENTS)).alias("line"))
    body = labelled.select(F.lit(False).alias("is_header"), format_lines(labelled, schemas.LABELLED_PAYMENTS).alias("line"))
    return header.unionByName(body)


def csv_scan_positional(spark: SparkSession, path: str, schema=schemas.PAYMENTS) -> DataFrame:
    """Load headerless CSV, naming the columns by position from ``schema``; malformed lines fail the read."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, header=False, mode="FAILFAST")


def csv_scan_header(spark: SparkSession, path: str, schema) -> DataFrame:
    """Load CSV with a header row through a fixed schema, checking header names against it."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, header=True, enforceSchema=False, mode="FAILFAST")


def csv_sink_reset_append(df: DataFrame, path: str, reset: bool = False, schema=schemas.PAYMENTS) -> None:
    """Append rows as headerless CSV; with ``reset`` first replace the folder by an empty typed dataset."""
    if reset:
        df.sparkSession.createDataFrame([], schema).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    df.select(*[f.name for f in schema.fields]).write.mode("append").options(**CSV_OPTIONS).csv(path)


def csv_sink_header(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with a header row; ``mode`` chooses replace (overwrite), append or refuse."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path, header=True)


def parquet_scan(spark: SparkSession, path: str, columns=None, schema=None) -> DataFrame:
    """Load a Parquet table, whole or only the named columns (pruned at the scan)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def parquet_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet (arrays included); ``mode`` chooses replace, append or refuse."""
    df.write.mode(mode).parquet(path)
