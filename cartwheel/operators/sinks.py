"""Writing marts: typed, rerunnable, and replacing only what a run owns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.sources.tables import table_exists


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, each cast to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_mart(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a mart with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of partition ``column`` present under ``path``, read from the folder names only.

    Finding the latest snapshot this way lists one directory level instead of
    reading the footers of every file of every snapshot.
    """
    if not table_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    return [
        unescape(status.getPath().getName()[len(prefix) :])
        for status in fs.listStatus(jpath)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    ]


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no row (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"{what}: no rows")
    return df
