"""Top-k rows per group without gathering a large group into one task.

With a fixed k, Spark's window group limit keeps the top k of each group on
the map side before the shuffle, so a group holding a third of all rows still
moves only k rows per partition.  With a per-group k (a column), the rows are
first ranked within (group, salt) buckets, cut to k there, and only those
survivors are ranked again per group; the result is exact because every
global top-k row is in its bucket's top k.  ``rank_in_groups`` ranks all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versedex.session import store

# Buckets a group is split into before the per-group ranking.
SALT_BUCKETS = 32


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int | str,
    rank_col: str = "rank",
    salt_of: str | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1.. within each group by ``order``; keep ranks up to ``k``.

    ``k`` is an int, or the name of a column constant within each group.
    ``order`` must be a total order within a group (end it with a unique key).
    """
    if isinstance(k, int):
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    if salt_of is None:
        raise ValueError("a per-group k needs a column to salt on")
    salt = F.pmod(F.xxhash64(salt_of), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt).repartition(*group, "_salt")
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    cut = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= F.col(k))
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        cut.drop("_r", "_salt")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= F.col(k))
    )


def rank_in_groups(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows with their place in their group, from 1, however large a group is.

    The rows are sorted over all tasks.  Where a task's part of a group starts
    follows from the counts of the tasks before it, one row per task and group."""
    at, task = F.monotonically_increasing_id(), F.shiftright("_at", 33)
    dealt = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = store(dealt.withColumn("_at", at).withColumn("_task", task), "ranked")
    counts = placed.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    parts = counts.select(group, "_task", (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(parts, [group, "_task"]).withColumn(rank_col, F.col("_at") + F.col("_shift")).select(*df.columns, rank_col)
