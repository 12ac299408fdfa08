"""Machine learning on analyzed lyrics with Spark ML.

Features are hashed term counts (``HashingTF``), so no vocabulary is gathered
on the driver, reweighted by ``IDF`` fitted on the whole corpus.  Models are
Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18


def tfidf_features(words_col: str = "words") -> list:
    """Hashed term counts reweighted by IDF, as the ``features`` column."""
    return [
        HashingTF(inputCol=words_col, outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="features"),
    ]


@dataclass
class GenreModel:
    model: PipelineModel
    test_accuracy: float
    test_size: int


def train_genre_classifier(docs: DataFrame, labels: DataFrame, held_out: F.Column) -> GenreModel:
    """Fit TF-IDF + multinomial naive Bayes (one pass over the data) on labelled documents
    outside ``held_out``; measure accuracy on those inside it."""
    labelled = docs.join(labels.select("doc_id", F.col("genre").alias("label_genre")), "doc_id")
    train = labelled.where(~held_out)
    test = labelled.where(held_out)
    indexer = StringIndexer(inputCol="label_genre", outputCol="label").fit(train)
    pipe = Pipeline(stages=[
        *tfidf_features(),
        indexer,
        NaiveBayes(modelType="multinomial", smoothing=0.2),
        IndexToString(inputCol="prediction", outputCol="genre", labels=indexer.labels),
    ])
    model = pipe.fit(train)
    scored = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("genre") == F.col("label_genre")).cast("long")).alias("ok")
    ).first()
    n = scored["n"] or 0
    acc = (scored["ok"] or 0) / n if n else 0.0
    return GenreModel(model=model, test_accuracy=acc, test_size=n)


def predict_genres(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Genre and its probability for every document with words."""
    stages = model.stages
    feats = PipelineModel(stages=stages[:2]).transform(docs.where(F.size("words") > 0))
    out = PipelineModel(stages=stages[3:]).transform(feats)
    return out.select("doc_id", "genre", F.array_max(vector_to_array("probability")).alias("probability"))


def kmeans_clusters(docs: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster L2-normalized TF-IDF vectors, so distances follow cosine."""
    pipe = Pipeline(stages=[
        *tfidf_features(),
        Normalizer(inputCol="features", outputCol="unit"),
        KMeans(featuresCol="unit", k=k, seed=seed, maxIter=20, predictionCol="cluster"),
    ])
    rows = docs.where(F.size("words") > 0)
    model = pipe.fit(rows)
    return model.transform(rows).select("doc_id", F.col("cluster").cast("int").alias("cluster"))


def lda_topics(docs: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Online LDA over hashed term counts; each document's topic mixture."""
    rows = docs.where(F.size("words") > 0)
    pipe = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 16),
        LDA(featuresCol="counts", k=k, seed=seed, maxIter=max_iter, optimizer="online",
            topicDistributionCol="mixture"),
    ])
    model = pipe.fit(rows)
    mix = vector_to_array("mixture")
    return model.transform(rows).select(
        "doc_id", mix.alias("topic_mixture"),
        F.expr("array_position(topic_mixture, array_max(topic_mixture)) - 1").cast("int").alias("top_topic"),
    )
