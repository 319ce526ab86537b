"""Working tables that outlive lost executors, and small helpers for DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartwheel.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    Cuts the lineage: later jobs neither compute it again nor depend on the executors
    that made it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the frame has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Bytes of all texts together."""
    from pyspark.sql import functions as F

    return int(df.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0)
