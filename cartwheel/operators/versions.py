"""Tables stored as finished versions that never change, with a record of the current ones.

Each build writes a folder of its own below the table's.  Only when it is complete does a new
numbered record name it as current, for the whole table or for one part of it such as a snapshot
date.  So a failed build leaves the table as it was, a build without rows replaces the old ones,
and a result that is read later still finds the files it was given.  Reading takes the last
record only, however many versions there are.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwheel.operators.sinks import conform
from cartwheel.sources.tables import file_system

RECORDS = "_records"  # a name that readers of Parquet folders skip
WHOLE = ""


@dataclass(frozen=True)
class Version:
    """One finished build: its folder, its number of rows, and the identity of what it was built from."""

    folder: str
    rows: int
    inputs: str = ""


def _record_names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = file_system(spark, f"{path}/{RECORDS}")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def current_versions(spark: SparkSession, path: str) -> dict[str, Version]:
    """The current version of each part of the table, from its last record."""
    for name in reversed(_record_names(spark, path)):
        fs, record = file_system(spark, f"{path}/{RECORDS}/{name}")
        stream = fs.open(record)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return {part: Version(**version) for part, version in json.loads(text).items()}
        except ValueError:
            continue  # its writer was stopped half-way; the record before it still holds
    return {}


def _record(spark: SparkSession, path: str, part: str, version: Version) -> None:
    """Name the version as current.  Of two writers at once the second one starts from the first one's record."""
    while True:
        names = _record_names(spark, path)
        parts = {p: asdict(v) for p, v in current_versions(spark, path).items()} | {part: asdict(version)}
        number = int(names[-1].split(".")[0]) + 1 if names else 1
        fs, record = file_system(spark, f"{path}/{RECORDS}/{number:012d}.json")
        try:
            stream = fs.create(record, False)
        except Py4JJavaError as error:
            if fs.exists(record):
                continue
            raise error
        stream.write(bytearray(json.dumps(parts).encode()))
        stream.close()
        return


def write_version(df: DataFrame, path: str, schema: StructType, part: str = WHOLE, inputs: str = "") -> Version:
    """Write the rows as the new version of the table or of one part of it, also if there are none."""
    spark = df.sparkSession
    folder = f"v{time.time_ns():020d}-{uuid.uuid4().hex}"
    conform(df, schema).write.parquet(f"{path}/{folder}", compression="zstd")
    version = Version(folder, spark.read.schema(schema).parquet(f"{path}/{folder}").count(), inputs)
    _record(spark, path, part, version)
    return version


def read_versions(spark: SparkSession, path: str, schema: StructType, versions: list[Version]) -> DataFrame:
    """The rows of the given versions together."""
    folders = [f"{path}/{v.folder}" for v in versions]
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.select(*schema.fieldNames())


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All current rows; fails when nothing was ever stored."""
    versions = current_versions(spark, path)
    if not versions:
        raise ValueError(f"{path}: table is empty")
    return read_versions(spark, path, schema, list(versions.values()))
