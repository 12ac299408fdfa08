"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.session import job_dir


def carried(rows: DataFrame, replaced: str = "") -> Column:
    """All columns but ``replaced`` as one struct ``row``, so that none can clash with a helper column."""
    return F.struct(*(F.col(f"`{name}`") for name in rows.columns if name != replaced)).alias("row")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost.  The files stay until the shared folder is cleaned."""
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
