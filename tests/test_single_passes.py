"""Jobs analyze each text once and move each table no more often than they must."""

from versedex.operators.ml import kmeans_clusters
from versedex.plans.corpus import analyzed, per_collection_index, postings_with_documents, with_documents
from versedex.plans.ml import kmeans_document_clusters


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_weights_carry_all_columns_of_their_document(spark):
    weights = spark.createDataFrame([(1, "a", 2, 1, 0.5, 1.0), (1, "b", 1, 2, 0.1, 0.1), (2, "b", 1, 2, 0.1, 0.1)],
                                    "doc_id long, token string, tf long, df long, idf double, tf_idf double")
    docs = spark.createDataFrame([(1, "n", ["a", "b", "a"]), (2, None, ["b"]), (3, "m", [])],
                                 "doc_id long, doc_name string, words array<string>")
    out = with_documents(weights, docs)
    assert out.columns == [*weights.columns, "doc_name", "words"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, weights.join(docs, "doc_id").collect()), key=str)


def test_postings_with_documents_read_stored_words(spark, data_dir):
    assert "regexp_replace" not in plan(postings_with_documents(spark, f"{data_dir}/sf0.001"))


def test_collections_are_weighed_from_stored_words(spark, data_dir):
    assert "regexp_replace" not in plan(per_collection_index(spark.read.parquet(f"{data_dir}/sf0.001/lyric_files.parquet")))


def test_clusters_are_stored_and_equal_those_of_a_plain_fit(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    clusters = kmeans_document_clusters(spark, root)
    assert "regexp_replace" not in plan(clusters)
    plain = kmeans_clusters(analyzed(spark, root).select("doc_id", "words"))
    assert sorted(clusters.collect()) == sorted(plain.collect())
