"""Invariants on the small tables with nulls, repeated rows and repeated keys."""

from pyspark.sql import functions as F

from versedex.plans import corpus, stats


def test_weights_invariants(spark, data_dir):
    root = f"{data_dir}/odd"
    idx = corpus.lyric_index(spark, root)
    summary = stats.corpus_summary(spark, root).first()
    tf_total = idx.postings.agg(F.sum("tf")).first()[0] or 0
    assert tf_total == summary["tokens_after"]
    bounds = idx.postings.agg(F.min("df"), F.max("df")).first()
    assert bounds[0] >= 1 and bounds[1] <= idx.n == summary["documents"]
    assert idx.postings.where(F.col("idf") < 0).count() == 0
    keys = idx.postings.groupBy("doc_id", "token").count().where(F.col("count") > 1).count()
    assert keys == 0


def test_token_lists_weigh_every_row(spark, data_dir):
    root = f"{data_dir}/odd"
    out = corpus.weigh_token_lists(spark, root)
    lists = spark.read.parquet(f"{root}/token_lists.parquet")
    n = lists.count()
    assert out.where(F.col("df") > n).count() == 0
    with_tokens = lists.where(F.size(F.coalesce("document", F.array())) > 0).count()
    assert out.select("doc_id").distinct().count() == with_tokens
