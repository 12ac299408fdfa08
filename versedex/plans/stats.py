"""Corpus and index statistics, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versedex.operators.analyze import analyzed_corpus, with_raw_words
from versedex.operators.index import build_index
from versedex.operators.search import exact_sum
from versedex.operators.topk import top_k_per_group
from versedex.operators.weighting import idf_expr
from versedex.plans.corpus import lyric_files, lyric_index
from versedex.sources.tables import load_table


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the corpus and its index in one row."""
    files = lyric_files(spark, root)
    idx = build_index(files)
    docs = idx.docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum((F.size("words") > 0).cast("long")).alias("with_postings"),
        F.sum("n_raw").cast("long").alias("tokens_before"),
        F.sum(F.size("words")).cast("long").alias("tokens_after"),
    )
    post = idx.postings.agg(F.count(F.lit(1)).alias("postings"),
                            F.countDistinct("token").alias("vocabulary"))
    nfiles = files.agg(F.count(F.lit(1)).alias("files"))
    # Three one-row aggregates side by side.
    return nfiles.crossJoin(docs).crossJoin(post).select(
        "files", "documents", F.coalesce("with_postings", F.lit(0)).alias("with_postings"),
        F.coalesce("tokens_before", F.lit(0)).alias("tokens_before"),
        F.coalesce("tokens_after", F.lit(0)).alias("tokens_after"), "postings", "vocabulary",
    )


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, documents, tokens, vocabulary and bytes per collection."""
    files = lyric_files(spark, root)
    colls = load_table(spark, root, "collections").select("collection_id", "code")
    per_files = files.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes"))
    docs = analyzed_corpus(files, keep=("collection_id", "doc_id"))
    per_docs = docs.groupBy("collection_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.size("words")).cast("long").alias("tokens"))
    vocab = (docs.select("collection_id", F.explode("words").alias("token"))
             .groupBy("collection_id").agg(F.countDistinct("token").alias("vocabulary")))
    out = colls.join(per_files, "collection_id", "left").join(per_docs, "collection_id", "left").join(
        vocab, "collection_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "collection_id", "code",
        F.coalesce("files", zero).alias("files"), F.coalesce("documents", zero).alias("documents"),
        F.coalesce("tokens", zero).alias("tokens"), F.coalesce("vocabulary", zero).alias("vocabulary"),
        F.coalesce("total_bytes", zero).cast("long").alias("total_bytes"),
    )


def document_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lengths per file.  Kept words are computed in the same projection as
    the raw tokens, so each text is analyzed once."""
    from versedex.functions.text import remove_stop_words

    raw = with_raw_words(lyric_files(spark, root))
    words = F.when(F.col("n_raw") > 0, remove_stop_words("raw_words")).otherwise(F.array())
    return raw.select(
        "doc_id",
        F.char_length("raw_text").cast("long").alias("n_chars"),
        F.col("n_raw").cast("long").alias("n_raw"),
        words.alias("_w"),
    ).select("doc_id", "n_chars", "n_raw", F.size("_w").cast("long").alias("n_words"),
             F.size(F.array_distinct("_w")).cast("long").alias("n_distinct"))


def posting_lists(spark: SparkSession, root: str) -> DataFrame:
    """The inverted index, one row per token, published as a table.  A
    token's list is the output itself, so its postings are gathered."""
    from versedex.session import job_dir
    from versedex.sinks import publish, read_published

    idx = lyric_index(spark, root)
    entry = F.struct((-F.col("tf_idf")).alias("_o"), F.col("doc_id"), F.col("tf_idf"))
    lists = idx.postings.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.array_sort(F.collect_list(entry)).alias("_p"))
    out = lists.select(
        "token", "df", idf_expr(idx.n, "df").alias("idf"),
        F.transform("_p", lambda e: F.struct(e["doc_id"].alias("doc_id"), e["tf_idf"].alias("tf_idf")))
        .alias("postings"),
    )
    table = job_dir(spark, "posting_lists")
    publish(out, table)
    return read_published(spark, table)


def stop_word_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that survive stop-word removal yet occur in half the files or more."""
    idx = lyric_index(spark, root)
    n = idx.n
    df = idx.postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return df.where(F.col("df") * 2 >= F.lit(n)).select("token", "df", (F.col("df") / F.lit(float(n))).alias("share"))


def approx_vocabulary_size(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per collection."""
    docs = analyzed_corpus(lyric_files(spark, root), keep=("collection_id", "doc_id"))
    return (docs.select("collection_id", F.explode_outer("words").alias("token"))
            .groupBy("collection_id")
            .agg(F.approx_count_distinct("token", rsd).cast("double").alias("vocabulary_estimate")))


def approx_top_tokens(spark: SparkSession, root: str, limit: int = 50) -> DataFrame:
    """Tokens in the most documents.  Document frequencies are summed map-side
    per token, so the exact count costs what a sketch would."""
    from pyspark.sql import Window

    idx = lyric_index(spark, root)
    df = idx.postings.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    best = df.orderBy(F.desc("df"), "token").limit(limit)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("df"), "token"))).select(
        "rank", "token", F.col("df").cast("double").alias("df_estimate"))


def approx_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile word counts per collection."""
    docs = analyzed_corpus(lyric_files(spark, root), keep=("collection_id", "doc_id"))
    q = F.percentile_approx(F.size("words").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy("collection_id").agg(q.alias("_q")).select(
        "collection_id", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"))


def top_terms_per_document(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each file's ten highest-weighted tokens."""
    idx = lyric_index(spark, root)
    ranked = top_k_per_group(idx.table, ["doc_id"], [F.desc("tf_idf"), F.col("token")], k)
    return ranked.select("doc_id", "rank", "token", "tf_idf")


def genre_term_profile(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Each genre's twenty tokens carrying the most TF-IDF weight."""
    from versedex.operators.quality import resolve_genre_labels

    idx = lyric_index(spark, root)
    labels = resolve_genre_labels(load_table(spark, root, "genre_tags"), lyric_files(spark, root))
    weights = idx.table.join(labels.select("doc_id", "genre"), "doc_id")
    per_genre = weights.groupBy("genre", "token").agg(exact_sum().alias("weight"))
    ranked = top_k_per_group(per_genre, ["genre"], [F.desc("weight"), F.col("token")], k)
    return ranked.select("genre", "rank", "token", "weight")


def collection_term_profile(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Describe each collection (folder) by the twenty tokens carrying the most
    TF-IDF weight in its files, weights from the whole corpus.  The collection
    rides through the index build as a per-document key, so no join is needed."""
    idx = build_index(lyric_files(spark, root), keep=("doc_id", "doc_name", "doc_path", "collection_id"))
    per = idx.postings.groupBy("collection_id", "token").agg(exact_sum().alias("weight"))
    ranked = top_k_per_group(per, ["collection_id"], [F.desc("weight"), F.col("token")], k)
    return ranked.select("collection_id", "rank", "token", "weight")
