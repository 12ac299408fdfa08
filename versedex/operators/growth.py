"""How a corpus and its index grew from day to day, from the snapshot and the change feed.

Every file passes through versions: its text in the snapshot, then each change
that was the newest by event time when it arrived.  A version counts from the
day it was received until the day the next one replaced it, so each text is
analyzed once, however many days the report spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versedex.functions.time import utc_date
from versedex.operators.analyze import analyzed_files
from versedex.operators.changes import CHANGE, SNAPSHOT, dedupe_file_changes
from versedex.session import store

_NEVER = -(2**63)


def file_versions(files: DataFrame, feed: DataFrame) -> DataFrame:
    """``doc_path``, ``kind``, ``change_id``, ``op``, and the days ``since`` and ``until`` a version counted.

    Only paths of the feed are listed.  The snapshot's version has no first day."""
    at = F.coalesce(F.unix_micros("modified_at"), F.lit(_NEVER)).alias("at")
    daily = feed.groupBy("doc_path", utc_date("received_at").alias("since")).agg(
        F.max(F.struct(at, F.lit(CHANGE).alias("kind"), "change_id", "op")).alias("_event"))
    known = files.join(feed.select("doc_path").distinct(), "doc_path", "left_semi").select(
        "doc_path", F.lit(None).cast("date").alias("since"),
        F.struct(at, F.lit(SNAPSHOT).alias("kind"), F.lit(_NEVER).alias("change_id"), F.lit("snapshot").alias("op")).alias("_event"))
    by_day = Window.partitionBy("doc_path").orderBy(F.asc_nulls_first("since"))
    newest = F.max("_event").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    versions = known.unionByName(daily).withColumn("_newest", newest).where(
        F.col("_newest").isNull() | (F.col("_event") > F.col("_newest")))
    return versions.select("doc_path", "since", F.lead("since").over(by_day).alias("until"),
                           "_event.kind", "_event.change_id", "_event.op")


def index_growth_daily(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Files, documents, postings and vocabulary of the corpus at the end of each day of the feed."""
    feed = dedupe_file_changes(changes)
    first, last = feed.agg(F.min(utc_date("received_at")), F.max(utc_date("received_at"))).first()
    versions = store(file_versions(files, feed), "file_versions")
    replaced = versions.where(F.col("kind") == SNAPSHOT).select("doc_path", "until")
    start = F.lit(first).cast("date")
    texts = files.join(replaced, "doc_path", "left").select(start.alias("since"), "until", "raw_text").unionByName(
        feed.join(versions.where((F.col("kind") == CHANGE) & (F.col("op") != "delete")).select(
            "change_id", "since", "until"), "change_id").select("since", "until", "raw_text"))
    texts = store(analyzed_files(texts, keep=("since", "until")).select(
        "since", "until", (F.col("n_raw") > 0).cast("long").alias("kept"), F.array_distinct("words").alias("tokens")), "versions")

    def steps(counted: DataFrame, *sums: Column, by: tuple[str, ...] = ()) -> DataFrame:
        """What each day adds: ``sign`` is 1 where a version begins and -1 where it ends."""
        ends = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")),
                                 F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))))
        return counted.withColumn("_end", ends).select("*", "_end.*").where("day is not null").groupBy(*by, "day").agg(*sums)

    sizes = steps(texts, F.sum("sign").alias("files"), F.sum(F.col("sign") * F.col("kept")).alias("documents"),
                  F.sum(F.col("sign") * F.size("tokens")).alias("postings"))
    uses = texts.select("since", "until", F.explode("tokens").alias("token")).groupBy("token", "since", "until").agg(
        F.count(F.lit(1)).alias("n"))
    by_token = Window.partitionBy("token").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    used = steps(uses, F.sum(F.col("sign") * F.col("n")).alias("more"), by=("token",)).withColumn(
        "_now", F.sum("more").over(by_token))
    words = used.groupBy("day").agg(F.sum(
        (F.col("_now") > 0).cast("long") - (F.col("_now") > F.col("more")).cast("long")).alias("vocabulary"))
    days = files.sparkSession.range(1).select(F.explode(F.sequence(start, F.lit(last).cast("date"))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return days.join(sizes, "day", "left").join(words, "day", "left").select("day", *(
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("long").alias(name)
        for name in ("files", "documents", "postings", "vocabulary")))
