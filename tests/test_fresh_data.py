"""Results follow the files: nothing stays cached between jobs."""

import glob
import shutil
import uuid

from versedex.operators.search import match_keywords
from versedex.plans import corpus
from versedex.session import job_dir, store


def _cached(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def _songs(spark, first, count):
    rows = [(i, 1, f"s{i}.txt", f"/srv/s{i}.txt", f"river song number{i}") for i in range(first, first + count)]
    return spark.createDataFrame(rows, "doc_id long, collection_id long, doc_name string, doc_path string, raw_text string")


def test_corpus_size_counts_files_added_since(spark):
    root = job_dir(spark, f"fresh-{uuid.uuid4().hex}")
    _songs(spark, 0, 3).write.parquet(f"{root}/lyric_files.parquet")
    assert corpus.corpus_size(spark, root).first()[0] == 3
    _songs(spark, 3, 2).write.mode("append").parquet(f"{root}/lyric_files.parquet")
    assert corpus.corpus_size(spark, root).first()[0] == 5


def _add_unseen(spark, root, songs):
    """Put more files into a table without Spark noticing, as another program would."""
    aside = job_dir(spark, "aside")
    songs.coalesce(1).write.parquet(aside)
    for part in glob.glob(f"{aside}/part-*"):
        shutil.copy(part, f"{root}/lyric_files.parquet")


def test_looking_up_a_rare_token_skips_most_rows(spark):
    songs = spark.range(40_000).selectExpr("id as doc_id", "concat('n', id) as token", "1.0 as tf_idf")
    spark.conf.set("parquet.block.size", 50_000)
    try:
        index = store(songs.repartition(2), "lookup", look_up="token")
    finally:
        spark.conf.unset("parquet.block.size")
    found = match_keywords(index, ["n777"])
    assert [r["doc_id"] for r in found.collect()] == [777]
    assert _rows_scanned(found) < 10_000


def _rows_scanned(df):
    """Rows that the scan of an executed plan gave."""
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().get("numOutputRows").get().value()


def test_analysis_needs_no_shuffle(spark, data_dir):
    plan = corpus.analyze_text(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan
