"""Writing job outputs as tables that readers only see when complete.

A table is a folder of versions.  ``publish`` writes a new version with
Spark's Parquet writer (whose commit protocol leaves no partial output) and
only then writes the version's marker under ``_published``; ``read_published``
reads the newest marked version.  A failed write therefore never replaces the
table that readers see, and re-running a job just adds a version.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKERS = "_published"


def new_version() -> str:
    """A version name that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table: str, partition_by: Sequence[str] = (),
            version: str | None = None) -> str:
    """Write ``df`` as a version of ``table`` and mark it published.

    A named version is rewritten whole if it exists, which makes a retried
    micro-batch publish the same version again instead of a second one."""
    writer = df.write.mode("overwrite" if version else "error")
    version = version or new_version()
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/v={version}")
    spark = df.sparkSession
    spark.range(1, numPartitions=1).select(F.lit(version).alias("version")).write.mode("overwrite").json(
        f"{table}/{_MARKERS}/{version}"
    )
    return version


def published_versions(spark: SparkSession, table: str) -> list[str]:
    """Published versions of ``table``, oldest first."""
    try:
        markers = spark.read.json(f"{table}/{_MARKERS}/*").select("version").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # anything but a table without versions
            raise
        return []
    return sorted(r["version"] for r in markers)


def batch_version(batch_id: int) -> str:
    """Version name of a streaming micro-batch; sorts in batch order."""
    return f"{batch_id:020d}"


def read_published(spark: SparkSession, table: str, version: str | None = None) -> DataFrame:
    """The newest published version of ``table`` (or the named one)."""
    if version is None:
        versions = published_versions(spark, table)
        if not versions:
            raise FileNotFoundError(f"no published version of {table}")
        version = versions[-1]
    return spark.read.parquet(f"{table}/v={version}")
