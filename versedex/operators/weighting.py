"""TF, DF, IDF and TF-IDF in long form: one row per (document, token).

tf(d, t)     = occurrences of t in d (raw count)
df(t)        = distinct documents containing t
N            = documents given to the weighting step (empty ones included)
idf(t)       = ln((N + 1) / (df(t) + 1))
tf_idf(d, t) = tf(d, t) * idf(t)

Plan shape, chosen for large corpora:

* ``term_frequency`` counts the words of a document inside its own row if every
  row has an id of its own, so nothing moves and memory holds one document.
  Otherwise each row moves once, as a list of words, to meet those of its id.
* ``document_frequency`` counts the term-frequency rows per token, again with
  partial counts, so a token found in most documents costs one row per task.
* N is a single number.
* The vocabulary joins the term frequencies on the token.  Widespread tokens
  are few but make up most of the index; they are sent to every task, so only
  the occurrences of the others move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.session import pin


# Tokens in more than this share of all documents are sent to every task.  There are
# at most as many as an average document has distinct tokens, divided by the share.
WIDESPREAD = 1 / 1000


def idf_expr(n: int | Column, df: Column | str = "df") -> Column:
    """Smoothed natural-log inverse document frequency."""
    n_col = n if isinstance(n, Column) else F.lit(n).cast("double")
    d = F.col(df) if isinstance(df, str) else df
    return F.log((n_col + 1.0) / (d + 1.0))


def assign_doc_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Give every row a unique 64-bit id and pin it with a checkpoint.

    The generated id depends on partitioning, so it is fixed once on reliable
    storage; every later branch of the plan reads the same pairs.
    """
    return pin(docs.withColumn(id_col, F.monotonically_increasing_id()))


def explode_tokens(docs: DataFrame, tokens_col: str = "words", keep: Sequence[str] = ("doc_id",),
                   token_col: str = "token") -> DataFrame:
    """One row per token occurrence; null or empty arrays give no rows."""
    return docs.select(*keep, F.explode(tokens_col).alias(token_col))


def _row_frequency(docs: DataFrame, tokens_col: str, keys: Sequence[str], token_col: str, tf_col: str) -> DataFrame:
    """Occurrences of each token in each row.  In the sorted list, a token's run ends where the next one starts."""
    ordered = docs.select(*keys, F.sort_array(tokens_col).alias("_sorted")).where(F.size("_sorted") > 0)
    starts = F.filter(F.sequence(F.lit(0), F.size("_sorted") - 1), lambda i: (i == 0) | ~F.get("_sorted", i).eqNullSafe(
        F.get("_sorted", i - 1)))
    runs = ordered.select("*", starts.alias("_starts"))
    counts = F.transform("_starts", lambda start, run: F.struct(
        F.get("_sorted", start).alias(token_col),
        (F.coalesce(F.get("_starts", run + 1), F.size("_sorted")) - start).cast("long").alias(tf_col)))
    return runs.select(*keys, F.inline(counts))


def term_frequency(docs: DataFrame, tokens_col: str = "words", keys: Sequence[str] = ("doc_id",),
                   token_col: str = "token", tf_col: str = "tf", unique: bool = False) -> DataFrame:
    """Occurrences per (document, token), a raw count.  ``keys`` may carry columns
    that depend on the id (name, path) without changing the grain.  ``unique`` says
    that no two rows share an id, so that each can be counted by itself."""
    if unique:
        return _row_frequency(docs, tokens_col, keys, token_col, tf_col)
    whole = docs.select(*keys, tokens_col).repartition(*keys)
    return (
        explode_tokens(whole, tokens_col, keys, token_col)
        .groupBy(*keys, token_col)
        .agg(F.count(F.lit(1)).alias(tf_col))
    )


def document_frequency(tf: DataFrame, token_col: str = "token", df_col: str = "df") -> DataFrame:
    """Documents per token, counted from the term-frequency rows.  Null tokens
    have no document frequency."""
    return (
        tf.where(F.col(token_col).isNotNull())
        .groupBy(token_col)
        .agg(F.count(F.lit(1)).alias(df_col))
    )


def corpus_size(docs: DataFrame) -> int:
    """N: every row given to the weighting step."""
    return docs.count()


def size_and_uniqueness(docs: DataFrame, id_col: str = "doc_id") -> tuple[int, bool]:
    """N, and whether every row has an id of its own."""
    n, ids = docs.agg(F.count(F.lit(1)), F.countDistinct(id_col)).first()
    return n, n == ids


def vocabulary(tf: DataFrame, n: int, token_col: str = "token", df_col: str = "df",
               idf_col: str = "idf") -> DataFrame:
    """Each token with its document frequency and IDF."""
    return document_frequency(tf, token_col, df_col).withColumn(idf_col, idf_expr(n, df_col))


def join_tf_idf(tf: DataFrame, vocab: DataFrame, token_col: str = "token", tf_col: str = "tf",
                idf_col: str = "idf", tf_idf_col: str = "tf_idf") -> DataFrame:
    """Left join of term frequencies to the vocabulary, then tf * idf."""
    return tf.join(vocab, token_col, "left").withColumn(
        tf_idf_col, F.col(tf_col) * F.col(idf_col)
    )


def weigh_terms(tf: DataFrame, n: int, token_col: str = "token", tf_col: str = "tf", df_col: str = "df",
                idf_col: str = "idf", tf_idf_col: str = "tf_idf") -> DataFrame:
    """Term frequencies with df, idf and tf_idf, counted over the same rows."""
    vocab = vocabulary(tf, n, token_col, df_col, idf_col)
    widespread = F.col(df_col) > n * WIDESPREAD
    near = tf.join(F.broadcast(vocab.where(widespread)), token_col, "left")
    rare = near.where(F.col(df_col).isNull()).select(*tf.columns)
    names = (token_col, tf_col, idf_col, tf_idf_col)
    return near.where(F.col(df_col).isNotNull()).withColumn(tf_idf_col, F.col(tf_col) * F.col(idf_col)).unionByName(
        join_tf_idf(rare, vocab.where(~widespread), *names))


def weigh(docs: DataFrame, tokens_col: str = "words", keys: Sequence[str] = ("doc_id",),
          n: int | None = None, unique: bool = False) -> DataFrame:
    """Postings with ``keys, token, tf, df, idf, tf_idf`` for documents already
    keyed by their id.  ``n`` defaults to the row count of ``docs``; ``unique`` is
    that of ``term_frequency``."""
    n = corpus_size(docs) if n is None else n
    return weigh_terms(term_frequency(docs, tokens_col, keys, unique=unique), n)


def tf_idf(
    documents: DataFrame,
    document_col: str = "document",
    doc_id_col: str = "doc_id",
    token_col: str = "token",
    tf_col: str = "tf",
    df_col: str = "df",
    idf_col: str = "idf",
    tf_idf_col: str = "tf_idf",
    key_col: str | None = None,
) -> DataFrame:
    """Token arrays to the TF-IDF table, carrying every input column through.

    ``key_col`` names a unique, non-null key to use as the document id; without
    one an id is generated and pinned.  Output columns: id, token, tf, df, idf,
    tf_idf, then the input columns.  No cleaning or case folding is done.
    """
    outputs = {doc_id_col, token_col, tf_col, df_col, idf_col, tf_idf_col}
    clash = sorted(c for c in documents.columns if c in outputs - {doc_id_col} and c != key_col)
    if clash:
        raise ValueError(f"input columns clash with output names: {clash}")
    if key_col is not None:
        docs = documents.withColumnRenamed(key_col, doc_id_col)
    else:
        docs = assign_doc_ids(documents, doc_id_col)
    n = corpus_size(docs)
    tf = term_frequency(docs, document_col, (doc_id_col,), token_col, tf_col)
    weights = weigh_terms(tf, n, token_col, tf_col, df_col, idf_col, tf_idf_col)
    carried = [c for c in docs.columns if c != doc_id_col]
    return weights.select(doc_id_col, token_col, tf_col, df_col, idf_col, tf_idf_col).join(
        docs.select(doc_id_col, *carried), doc_id_col, "left"
    )
