"""Jobs that analyze and weigh the lyric corpus."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versedex.functions.stopwords import spark_stop_words
from versedex.functions.text import remove_stop_words as remove_stop_words_col
from versedex.functions.text import strip_contractions as strip_contractions_col
from versedex.functions.text import strip_punctuation as strip_punctuation_col
from versedex.operators.analyze import analyzed_corpus, with_raw_words
from versedex.operators.index import Index, build_index, sorted_index
from versedex.operators.registry import new_ids
from versedex.operators.weighting import assign_doc_ids as assign_ids
from versedex.operators.weighting import document_frequency as df_counts
from versedex.operators.weighting import idf_expr, term_frequency as tf_counts
from versedex.operators.weighting import size_and_uniqueness, tf_idf, weigh
from versedex.session import job_dir, store
from versedex.sinks import publish, read_published
from versedex.sources.tables import load_table
from versedex.sources.text_folder import read_text_folder

# Languages with a stop list of their own, and Spark's name of that list.
STOP_LISTS = {"de": "german", "es": "spanish", "fr": "french"}


def lyric_files(spark: SparkSession, root: str) -> DataFrame:
    """The lyric file snapshot under ``root``."""
    return load_table(spark, root, "lyric_files")


def lyric_index(spark: SparkSession, root: str) -> Index:
    """The word-weight index of all lyric files."""
    return build_index(lyric_files(spark, root))


def analyzed(spark: SparkSession, root: str) -> DataFrame:
    """Kept documents with their words."""
    return analyzed_corpus(lyric_files(spark, root))


def strip_contractions(spark: SparkSession, root: str) -> DataFrame:
    """Each file's text with contractions and possessives deleted (analyzer step 1)."""
    return lyric_files(spark, root).select("doc_id", strip_contractions_col("raw_text").alias("no_abbr"))


def strip_punctuation(spark: SparkSession, root: str) -> DataFrame:
    """Each file's text after steps 1 and 2: contractions, then ASCII punctuation deleted."""
    text = strip_punctuation_col(strip_contractions_col("raw_text"))
    return lyric_files(spark, root).select("doc_id", text.alias("no_punct"))


def tokenize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each file's raw tokens (steps 1-3) and their count."""
    return with_raw_words(lyric_files(spark, root)).select("doc_id", "raw_words", "n_raw")


def drop_empty_documents(spark: SparkSession, root: str) -> DataFrame:
    """Files with at least one raw token: the documents counted in N."""
    raw = with_raw_words(lyric_files(spark, root)).select("doc_id", "raw_words", "n_raw")
    return raw.where(F.col("n_raw") > 0).select("doc_id", "raw_words")


def analyze_text(spark: SparkSession, root: str) -> DataFrame:
    """Word lists of the kept files, the input of every index."""
    return analyzed(spark, root).select("doc_id", "doc_name", "doc_path", "words")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Pre-split token arrays with stop words removed, order, case and repeats kept."""
    lists = load_table(spark, root, "token_lists")
    return lists.select("list_id", remove_stop_words_col("document").alias("words"))


def token_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept word with its position in the file's word list."""
    return analyzed(spark, root).select("doc_id", F.posexplode("words").alias("pos", "token"))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token in each analyzed file."""
    return tf_counts(analyzed(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of analyzed files containing each token."""
    return df_counts(tf_counts(analyzed(spark, root)))


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """N, the number of files kept by the analyzer."""
    return analyzed(spark, root).agg(F.count(F.lit(1)).alias("n"))


def vocabulary_idf(spark: SparkSession, root: str) -> DataFrame:
    """Each token's document frequency and smoothed IDF."""
    idx = lyric_index(spark, root)
    return idx.postings.groupBy("token").agg(F.count(F.lit(1)).alias("df")).withColumn(
        "idf", idf_expr(idx.n, "df")
    )


def postings_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """The full TF-IDF table: tf, df, idf and tf_idf per (file, token)."""
    return lyric_index(spark, root).postings.select("doc_id", "token", "tf", "df", "idf", "tf_idf")


def postings_with_documents(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF rows with the file's columns and words."""
    docs = store(analyzed_corpus(lyric_files(spark, root), keep=(
        "doc_id", "collection_id", "doc_name", "doc_path", "size_bytes", "modified_at")), "analyzed")
    return with_documents(weigh(docs, "words", ("doc_id",), *size_and_uniqueness(docs)), docs.drop("n_raw"))


def with_documents(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """Every weight with all columns of its document.

    A document meets its weights as one list and is repeated for each of them
    only in the result, so its words are moved and sorted once."""
    listed = weights.groupBy("doc_id").agg(F.collect_list(F.struct("token", "tf", "df", "idf", "tf_idf")).alias("_weights"))
    return docs.join(listed, "doc_id").select(*docs.columns, F.inline("_weights")).select(
        "doc_id", "token", "tf", "df", "idf", "tf_idf", *(c for c in docs.columns if c != "doc_id"))


def index_lyric_files(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Build the index, publish it as ``table`` (by default a table of its own)
    and return it in its published order.  ``read_published(spark, table)`` gives
    it to later searches."""
    idx = lyric_index(spark, root)
    table = table or job_dir(spark, "lyric_index")
    publish(idx.table, table)
    return sorted_index(read_published(spark, table))


def folder_index(spark: SparkSession, folder: str) -> Index:
    """The word-weight index of the text files directly in a folder, each with an id made from its path."""
    files = read_text_folder(spark, folder)
    ids = new_ids(files, spark.createDataFrame([], "doc_id long"))
    return build_index(files.join(ids, "doc_path"))


def index_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Index a folder of text files, publish the index as ``table`` and return it."""
    publish(folder_index(spark, folder).table, table)
    return read_published(spark, table)


def index_texts(docs: DataFrame, table: str, key: str, text: str, language: str, carry: Sequence[str],
                stop_lists: Mapping[str, Iterable[str]]) -> DataFrame:
    """Index a multilingual text table under its own column names, publish it as
    ``table`` and return it: ``key``, the ``carry`` columns, token and tf_idf.

    Each row loses the stop words of its own language; weights span all languages."""
    idx = build_index(docs, text, (key, *carry), stop_words=stop_lists, language_col=language)
    publish(idx.postings.select(key, *carry, "token", "tf_idf"), table)
    return read_published(docs.sparkSession, table)


def index_documents_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The word-weight index of the web documents, with German, Spanish and
    French stop words removed from documents in those languages."""
    lists = {code: spark_stop_words(name) for code, name in STOP_LISTS.items()}
    return index_texts(load_table(spark, root, "documents"), job_dir(spark, "document_index"),
                       key="doc_id", text="text", language="lang", carry=["source"], stop_lists=lists)


def assign_doc_ids(spark: SparkSession, root: str) -> DataFrame:
    """A unique, pinned 64-bit id for every token list."""
    lists = load_table(spark, root, "token_lists").select("list_id")
    return assign_ids(lists)


def weigh_token_lists(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF of pre-split token arrays, keyed by list id, other columns carried through."""
    lists = load_table(spark, root, "token_lists")
    return tf_idf(lists, key_col="list_id").select(
        "doc_id", "token", "tf", "df", "idf", "tf_idf", "document", "batch_tag"
    )


def per_collection_index(files: DataFrame) -> DataFrame:
    """Each collection weighed as its own corpus: N and df per collection.

    Texts are analyzed once, in one pass over all collections: term frequencies carry the collection, and
    N and df are grouped by it, so a large collection is spread like any other."""
    docs = store(analyzed_corpus(files, keep=("collection_id", "doc_id", "doc_name", "doc_path")), "analyzed")
    n = docs.groupBy("collection_id").agg(F.count(F.lit(1)).alias("_n"))
    tf = tf_counts(docs, keys=("collection_id", "doc_id", "doc_name", "doc_path"), unique=size_and_uniqueness(docs)[1])
    df = tf.groupBy("collection_id", "token").agg(F.count(F.lit(1)).alias("_df"))
    vocab = df.join(n, "collection_id").withColumn("_idf", idf_expr(F.col("_n"), "_df"))
    out = tf.join(vocab, ["collection_id", "token"]).select(
        "collection_id", "doc_id", "doc_name", "doc_path", "token",
        (F.col("tf") * F.col("_idf")).alias("tf_idf"),
    )
    return out


def write_index_per_collection(spark: SparkSession, files: DataFrame, table: str) -> DataFrame:
    """Write the per-collection index under ``table/collection_id=<id>``.

    Each collection is its own write followed by a marker, so after a stop a
    rerun computes and writes only the collections without a marker.  The
    remaining collections are still weighed in one pass."""
    done = set()
    try:
        marks = spark.read.json(f"{table}/_done/*").select("collection_id").collect()
        done = {r["collection_id"] for r in marks}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # anything but nothing written yet
            raise
    todo = files.where(~F.col("collection_id").isin(list(done))) if done else files
    # Kept apart by collection, so that each write below reads its own rows only.
    index = store(per_collection_index(todo), "collection_postings", folders=["collection_id"])
    # Collection ids only: one small row per folder.
    pending = [r["collection_id"] for r in index.select("collection_id").distinct().collect()]
    for cid in sorted(pending):
        part = index.where(F.col("collection_id") == cid).drop("collection_id")
        part.write.mode("overwrite").parquet(f"{table}/collection_id={cid}")
        spark.createDataFrame([(cid,)], "collection_id bigint").write.mode("overwrite").json(
            f"{table}/_done/{cid}"
        )
    return spark.read.option("basePath", table).parquet(f"{table}/collection_id=*")


def index_per_collection(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Each collection indexed as its own corpus.  After a stop, a rerun with the
    same ``table`` computes only the collections not fully written."""
    table = table or job_dir(spark, "index_per_collection")
    out = write_index_per_collection(spark, lyric_files(spark, root), table)
    return out.select(F.col("collection_id").cast("bigint"), "doc_id", "doc_name", "doc_path", "token", "tf_idf")
