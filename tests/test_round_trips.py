"""Round trips and held-out checks for jobs without reference SQL."""

import pytest
from pyspark.sql import functions as F

from versedex.operators import ml
from versedex.operators.quality import resolve_genre_labels
from versedex.plans import corpus, ml as ml_jobs, stats


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def index_rows(spark, root):
    idx = corpus.lyric_index(spark, root)
    return sorted((r["doc_id"], r["token"], round(r["tf_idf"], 12)) for r in idx.table.collect()), idx


def test_posting_lists_round_trip_to_the_index(spark, root):
    want, _ = index_rows(spark, root)
    lists = stats.posting_lists(spark, root).collect()
    back = []
    for r in lists:
        weights = [(-p["tf_idf"], p["doc_id"]) for p in r["postings"]]
        assert weights == sorted(weights)
        assert r["df"] == len(r["postings"])
        back += [(p["doc_id"], r["token"], round(p["tf_idf"], 12)) for p in r["postings"]]
    assert sorted(back) == want


def test_genre_classifier_held_out_accuracy(spark, root):
    docs = corpus.analyzed(spark, root).select("doc_id", "words")
    labels = resolve_genre_labels(spark.read.parquet(f"{root}/genre_tags.parquet"),
                                  spark.read.parquet(f"{root}/lyric_files.parquet"))
    fitted = ml.train_genre_classifier(docs, labels, F.col("doc_id") % 5 == 0)
    assert fitted.test_size > 0 and fitted.test_accuracy >= 0.6
    pred = ml.predict_genres(fitted.model, docs)
    assert pred.count() == docs.where(F.size("words") > 0).count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_clusters_and_topics_cover_every_document(spark, root):
    with_words = corpus.analyzed(spark, root).where(F.size("words") > 0).count()
    clusters = ml_jobs.kmeans_document_clusters(spark, root)
    assert clusters.count() == with_words
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= 8)).count() == 0
    topics = ml_jobs.lda_topics(spark, root)
    assert topics.count() == with_words
    sums = topics.select(F.aggregate("topic_mixture", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-6).count() == 0
