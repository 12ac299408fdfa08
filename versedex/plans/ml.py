"""Machine-learning jobs over the analyzed lyrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versedex.operators import ml
from versedex.operators.quality import resolve_genre_labels
from versedex.plans.corpus import analyzed, lyric_files
from versedex.session import job_dir, store
from versedex.sinks import publish
from versedex.sources.tables import load_table


def genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled songs whose id is not a multiple of 5, test on the
    rest, save the model and its test accuracy, and predict every song."""
    docs = analyzed(spark, root).select("doc_id", "words")
    labels = resolve_genre_labels(load_table(spark, root, "genre_tags"), lyric_files(spark, root))
    fitted = ml.train_genre_classifier(docs, labels, F.col("doc_id") % 5 == 0)
    base = job_dir(spark, "genre_classifier")
    fitted.model.write().save(f"{base}/model")
    publish(spark.createDataFrame([(fitted.test_accuracy, fitted.test_size)],
                                  "test_accuracy double, test_documents long"), f"{base}/metrics")
    return ml.predict_genres(fitted.model, docs)


def kmeans_document_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each analyzed file's cluster among eight, by k-means on unit TF-IDF vectors."""
    docs = analyzed(spark, root).select("doc_id", "words").persist()  # read by each step of the fit
    clusters = store(ml.kmeans_clusters(docs), "clusters")
    docs.unpersist()
    return clusters


def lda_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each analyzed file's mixture over eight LDA topics."""
    return ml.lda_topics(analyzed(spark, root).select("doc_id", "words"))
