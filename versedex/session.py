"""Session-level helpers: the shared folder for checkpoints and job tables.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``.  The library never invents a local folder;
callers (tests, notebooks) set that option when their session lacks it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises if the session names none."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/versedex/{job}/{uuid.uuid4().hex}"


def store(df: DataFrame, job: str, look_up: str | None = None, folders: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as a table of its own under the shared folder and read it back.

    Unlike a cached DataFrame, the table belongs to this run alone: a later job
    that reads the same files again sees them as they are then.  It also outlives
    lost executors.  The files stay until the shared folder is cleaned.

    ``look_up`` names a column that rows are looked up by.  They are sorted by it
    in every file and Bloom filters are kept, so that a lookup skips most row groups.
    ``folders`` names columns with few values whose rows are kept, and read, apart."""
    path, writer = job_dir(df.sparkSession, job), df.write
    if look_up:
        writer = df.sortWithinPartitions(look_up).write.option(f"parquet.bloom.filter.enabled#{look_up}", "true")
    writer.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def pin(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to reliable storage and cut its lineage.

    Used where a plan is not deterministic (generated ids) or where a lost
    executor must not force a long recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
