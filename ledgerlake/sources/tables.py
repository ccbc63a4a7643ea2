"""Scans: raw tables, CSV drops and catalog tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw Parquet tables with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base_dir, name))


def raw_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "raw_transactions")


def user_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "user_extracts")


def rate_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "rate_candles")


def rate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_raw(spark, base_dir, "rate_pages")


# CSV options that keep text byte for byte: no trimming, NULL written as \N
# (so an empty string stays an empty string), timestamps keep microseconds.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "\"\"",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "escape": "\"",
}

CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "mode": "PERMISSIVE", "enforceSchema": "false"}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read headed CSV files.  A schema is declared; inference is opt-in (schema=None).

    ``multi_line`` allows line breaks inside quoted values, but gives each whole file
    to one task; without it, large files are split.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def scan_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Concatenate every CSV file matching a glob; Spark raises if nothing matches."""
    return scan_csv(spark, pattern, schema)


def scan_table(spark: SparkSession, name: str | None = None, path: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name or by storage path."""
    if (name is None) == (path is None):
        raise ValueError("give exactly one of name and path")
    if name is not None:
        return spark.table(name)
    return spark.read.format(fmt).load(path)
