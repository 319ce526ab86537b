"""Typed access to a folder of marketplace extracts (one Parquet file or folder per table)."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.schemas import SOURCE_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name``: ``<dir>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (never inferred)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark resolves a path with, and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark resolves it with."""
    fs, found = file_system(spark, path)
    return bool(fs.exists(found))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the file system Spark resolves it with."""
    fs, found = file_system(spark, path)
    return bool(fs.exists(found) and fs.getFileStatus(found).isDirectory())


def file_identities(spark: SparkSession, paths: dict[str, str]) -> dict[str, str]:
    """A text for each named file or folder that changes with its files' names, sizes or times.

    Spark lists the files; their contents are not read.
    """
    found = {name: path for name, path in paths.items() if table_exists(spark, path)}
    if not found:
        return {}
    files = [
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
        .select(F.lit(name).alias("name"), F.element_at(F.split("path", "/"), -1).alias("file"), "length", "modificationTime")
        for name, path in found.items()
    ]
    one = F.xxhash64("file", "length", "modificationTime").cast("decimal(38,0)")
    rows = reduce(DataFrame.unionByName, files).groupBy("name").agg(F.count("*").alias("n"), F.sum(one).alias("sum")).collect()
    return {r["name"]: f"{r['n']}:{r['sum']}" for r in rows}


@dataclass(frozen=True)
class RetailSource:
    """The marketplace extracts of one environment, read lazily with fixed schemas."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def identities(self, names: tuple[str, ...]) -> dict[str, str]:
        """What each table's files are now; a changed, added or removed file changes it."""
        return file_identities(self.spark, {n: table_path(self.source_dir, n) for n in names})

    @property
    def tag(self) -> str:
        """Short stable name of the source folder, used to keep outputs of different sources apart."""
        import hashlib

        path = os.path.abspath(self.source_dir) if "://" not in self.source_dir else self.source_dir
        digest = hashlib.sha1(path.encode()).hexdigest()[:8]
        return f"{os.path.basename(path.rstrip('/'))}-{digest}"

    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    def person_orders(self) -> DataFrame:
        """The orders for marts about persons, which may have their persons already."""
        return self.orders()

    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    def items(self) -> DataFrame:
        return self.table("order_items")

    def payments(self) -> DataFrame:
        return self.table("order_payments")

    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    def products(self) -> DataFrame:
        return self.table("products")

    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    def sellers(self) -> DataFrame:
        return self.table("sellers")

    def translations(self) -> DataFrame:
        return self.table("category_translation")

    def score_requests(self) -> DataFrame:
        return self.table("score_requests")

    def score_log(self) -> DataFrame:
        return self.table("score_log")
