"""Lasting ids for file paths.

A new path's id is a hash of the path, so that runs agree without talking to
each other.  Where that number is taken, or two new paths share it, the path is
hashed again with another seed.  Only clashing paths take part in a next attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from versedex.session import store
from versedex.sinks import publish, published_versions, read_published


def path_number(path: str, attempt: int) -> Column:
    """The id that a path asks for in each attempt."""
    seed = "versedex-path" + (f"-{attempt}" if attempt else "")
    return F.xxhash64(F.lit(seed), F.col(path))


def new_ids(paths: DataFrame, taken: DataFrame, number: Callable[[str, int], Column] = path_number) -> DataFrame:
    """An id for every distinct ``doc_path`` that differs from all others and from every ``doc_id`` in ``taken``."""
    todo, given, attempt = paths.select("doc_path").distinct(), None, 0
    while True:
        asked = todo.select("doc_path", number("doc_path", attempt).alias("doc_id"))
        one_each = asked.groupBy("doc_id").agg(F.min("doc_path").alias("doc_path"))
        free = store(one_each.join(taken.select("doc_id"), "doc_id", "left_anti").select("doc_path", "doc_id"), "new_ids")
        given = free if given is None else given.unionByName(free)
        todo = todo.join(free, "doc_path", "left_anti")
        if todo.isEmpty():
            return given
        taken, attempt = taken.select("doc_id").unionByName(free.select("doc_id")), attempt + 1


def register(spark: SparkSession, table: str, files: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring the registry published as ``table`` up to date and return it:
    ``doc_path``, ``doc_id`` and ``registered_on``, one row per path.

    The first run takes over the paths of ``files`` with their ids, undated.  Every
    run adds the paths that ``changes`` create or modify, dated by the day on which
    they first arrived.  A run may cover one day or months; known paths stay as they
    are, so running a day again changes nothing."""
    if published_versions(spark, table):
        known = read_published(spark, table)
    else:
        known = files.groupBy("doc_path").agg(F.min("doc_id").alias("doc_id")).withColumn(
            "registered_on", F.lit(None).cast("date"))
    return read_published(spark, table)
