"""CSV extracts for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.store import TableStore


def _plain_text(df: DataFrame) -> DataFrame:
    """Decimals as plain text with their fixed places (never exponent notation); other columns as they are."""
    cols = [
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_counted_extract(store: TableStore, name: str, df: DataFrame) -> int:
    """Write a report like :func:`write_extract`; returns its number of rows, counted as they are written."""
    written = Observation()
    write_extract(store, name, df.observe(written, F.count(F.lit(1)).alias("rows")))
    return written.get["rows"]


def write_extract(store: TableStore, name: str, df: DataFrame) -> str:
    """Write a report as CSV with a header line, NULL as an empty field; a rerun replaces it.

    The report's sort order is kept: a sorted DataFrame is range-partitioned,
    and its part files follow one another in order.
    """
    return store.write(name, _plain_text(df), fmt="csv", header=True, nullValue="", emptyValue='""')


def write_typed_extract(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Write a report like :func:`write_extract` and return the file's rows with the report's column types."""
    return store.spark.read.schema(df.schema).option("header", True).csv(write_extract(store, name, df))


def read_extract(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An extract read back as text, every column a string and empty fields NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path)
