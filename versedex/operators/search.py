"""Keyword search over the word-weight index.

A document's score for a query is the sum of its tf_idf over postings whose
token equals one of the query's keywords (each keyword once).  Documents
matching nothing are absent; a match of weight 0 is present.  Results are the
k best, ties by ``doc_id`` ascending, with a 1-based rank.

``search_documents`` answers one query: the keywords become an ``IN`` list
that reaches the index scan, and the top k is a bounded ``TakeOrderedAndProject``.
``search_batch`` answers a table of queries.  Queries with the same keyword set
have the same answer, so each distinct set is scored once (a monitoring probe
repeating one query costs one search, not millions), with the largest k any of
its askers wants, and the answers are joined back to every asker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords, query_key
from versedex.operators.shares import SLACK, search_shares
from versedex.operators.topk import rank_in_groups, top_k_per_group
from versedex.session import store

DOC_COLUMNS = ("doc_id", "doc_name", "doc_path")
RESULT_COLUMNS = ("rank", "doc_id", "doc_name", "doc_path", "doc_rank")


@dataclass(frozen=True)
class IndexColumns:
    """The names an index table gives to the five columns that search reads."""

    doc_id: str = "doc_id"
    doc_name: str = "doc_name"
    doc_path: str = "doc_path"
    token: str = "token"
    weight: str = "tf_idf"

    def read(self, index: DataFrame) -> DataFrame:
        """The five columns under the default names; a missing one is an error."""
        missing = [name for name in astuple(self) if name not in index.columns]
        if missing:
            raise ValueError(f"the index has no column {', '.join(missing)}; it has {', '.join(index.columns)}")
        return index.select([F.col(f"`{own}`").alias(name) for own, name in
                             zip(astuple(self), astuple(IndexColumns()))])

    def name(self, answers: DataFrame) -> DataFrame:
        """Answers with the document columns under the table's own names."""
        own = dict(zip(DOC_COLUMNS, astuple(self)))
        return answers.select([F.col(c).alias(own.get(c, c)) for c in answers.columns])


def compared(score: str, decimals: int | None) -> Column:
    """The score as answers are ranked by it: whole, or rounded to ``decimals``."""
    return F.col(score) if decimals is None else F.round(score, decimals)


def exact_sum(col: str = "tf_idf") -> Column:
    """Sum of weights in fixed-point decimal, which is associative: the score
    does not depend on the order Spark adds the postings in, so documents with
    equal weights tie exactly and the tie goes to the smaller id in any plan."""
    return F.sum(F.col(col).cast("decimal(38,18)")).cast("double")


def query_keywords(spark: SparkSession, q: str | None) -> list[str]:
    """Keywords of one query string, by the same expression the batch path uses."""
    row = spark.range(1).select(extract_keywords(F.lit(q).cast("string")).alias("k")).first()
    return list(row["k"])


def match_keywords(index: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Postings whose token equals one of the keywords.  No keywords, no rows."""
    if not keywords:
        return index.where(F.lit(False))
    return index.where(F.col("token").isin(list(keywords)))


def score_documents(matches: DataFrame) -> DataFrame:
    """Summed weight per document as ``doc_rank``, best first, ties by id."""
    return (
        matches.groupBy(*DOC_COLUMNS)
        .agg(exact_sum().alias("doc_rank"))
        .orderBy(F.desc("doc_rank"), "doc_id")
    )


def search_documents(index: DataFrame, keywords: Sequence[str], k: int = 5,
                     columns: IndexColumns = IndexColumns()) -> DataFrame:
    """The k best documents for one keyword set, with rank 1..k.  ``columns``
    names the index's columns, and the answer carries those names."""
    matches = match_keywords(columns.read(index), keywords if k > 0 else [])
    best = score_documents(matches).limit(max(k, 0))
    # At most k rows, already in one partition after the top-k.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("doc_rank"), "doc_id")))
    return columns.name(ranked.select(*RESULT_COLUMNS))


# Postings read per keyword and wanted answer in the first step, and how many times more in each next one.
FIRST_READ, GROWTH = 2, 8
# A list is read to its end once no more than so many times the postings of the next step are left to read.
FULL_SCORING = 8
# Postings that a task holds, and the fewest distinct queries worth a task of their own.
SHARE, GROUP = 2_000_000, 10_000
# Larger weights are not added up in tasks.
WEIGHT_LIMIT = 1e9


def _score_all(terms: DataFrame, postings: DataFrame, tie_col: str = "doc_id") -> DataFrame:
    """Exact scores of every document matching each distinct query."""
    keys = dict.fromkeys(["_q", "_kmax", "doc_id", tie_col])
    return terms.join(postings, "token").groupBy(*keys).agg(exact_sum().alias("doc_rank"))


def _best(scored: DataFrame, decimals: int | None, tie_col: str = "doc_id") -> DataFrame:
    """The answers of every distinct query among scored documents, with their ``rank``."""
    return top_k_per_group(scored, ["_q"], [compared("doc_rank", decimals).desc(), F.col(tie_col)], "_kmax", salt_of="doc_id")


def posting_blocks(postings: DataFrame, decimals: int | None = None) -> DataFrame:
    """The postings of every token in order of weight, cut into growing blocks.

    ``place`` counts a token's postings from 1.  The blocks, ``GROWTH`` times as
    long each as the one before, are kept apart, so that reading the heaviest
    postings does not touch the others.  The first posting of a block has the
    highest weight of all that follow, which bounds what is left unread."""
    ranked = rank_in_groups(postings, "token", [compared("tf_idf", decimals).desc(), F.col("doc_id")], "place")
    block = F.ceil(F.log(float(GROWTH), F.col("place") / GROWTH)).cast("int")
    return store(ranked.withColumn("block", F.greatest(block, F.lit(0))), "posting_blocks", folders=["block"])


def _search_lists(terms: DataFrame, postings: DataFrame, tie_col: str, decimals: int | None) -> DataFrame:
    """The ranked answers of every distinct query, found by the tasks that hold the posting lists.

    The documents of most weight answer first.  A query goes on to the others only if
    their heaviest weights could add up to more than it has found."""
    numbers = store(terms.select("token").distinct().withColumn("_t", F.monotonically_increasing_id()), "query_tokens")
    used = store(postings.join(numbers, "token").select(F.col("_t").alias("token"), "doc_id", F.col(tie_col).alias("tie"), "tf_idf"),
                 "query_postings")
    size, plain = used.agg(F.count(F.lit(1)), F.count(F.when(F.abs("tf_idf") < WEIGHT_LIMIT, 1))).first()
    if plain < size:  # null, infinite or huge weights
        return _best(_score_all(terms, postings, tie_col), decimals, tie_col)
    asks = store(terms.join(numbers, "token").groupBy("_q", "_kmax").agg(F.collect_list("_t").alias("tokens")), "numbered_queries")
    cores = asks.sparkSession.sparkContext.defaultParallelism

    def search(rows: DataFrame, size: int, asks: DataFrame) -> DataFrame:
        shares = -(-size // SHARE) or 1
        groups = max(1, min(-(-cores // shares), asks.count() // GROUP))
        weighed = rows.select("token", "doc_id", "tie", F.col("tf_idf").cast("decimal(38,18)").alias("weight"))
        return search_shares(weighed, asks, shares, groups, decimals, FIRST_READ, GROWTH, FULL_SCORING)

    def ranked(found: DataFrame) -> DataFrame:
        if tie_col != "doc_id":
            found = found.join(used.groupBy("doc_id").agg(F.min("tie").alias("_tie")), "doc_id")
        order = [compared("doc_rank", decimals).desc(), F.col("doc_id" if tie_col == "doc_id" else "_tie")]
        return found.withColumn("rank", F.row_number().over(Window.partitionBy("_q").orderBy(*order)))

    unknown = asks.withColumn("least", F.lit(float("-inf")))
    if size <= SHARE:
        return ranked(search(used, size, unknown))
    heavy = used.groupBy("doc_id").agg(F.sum("tf_idf").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    least_sum = heavy.agg(F.percentile_approx("_sum", 1 - SHARE / size / 8, 10_000)).first()[0]
    heavy = store(heavy.where(F.col("_sum") >= least_sum), "heavy_documents")
    n_heavy = heavy.agg(F.sum("_n")).first()[0]
    first = store(search(used.join(heavy.select("doc_id"), "doc_id", "left_semi"), n_heavy, unknown), "first_answers")
    kth = first.groupBy("_q").agg(F.count(F.lit(1)).alias("_found"), F.min("doc_rank").alias("_kth"))
    light = used.join(heavy.select("doc_id"), "doc_id", "left_anti")
    heaviest = light.groupBy("token").agg(F.greatest(F.max("tf_idf"), F.lit(0.0)).alias("_most"))
    bounds = asks.select("_q", F.explode("tokens").alias("token")).join(heaviest, "token").groupBy("_q").agg(
        F.sum("_most").alias("_most"), F.count(F.lit(1)).alias("_terms"))
    unit = 0.0 if decimals is None else 10.0 ** -decimals
    least = F.when(F.col("_found") >= F.col("_kmax"), F.col("_kth")).otherwise(float("-inf"))
    rest = asks.join(bounds, "_q").join(kth, "_q", "left").withColumn("least", least).where(
        F.col("_most") * (1 + SLACK) + unit * (F.col("_terms") + 1) >= F.col("least"))
    rest = store(rest.select("_q", "_kmax", "tokens", "least"), "open_queries")
    return ranked(first.unionByName(search(light, size - n_heavy, rest)))


def search_batch(
    index: DataFrame,
    queries: DataFrame,
    query_id: str = "log_id",
    keywords_col: str = "keywords",
    k_col: str = "k",
    tie_col: str = "doc_id",
    documents: DataFrame | None = None,
    by_blocks: bool = True,
    columns: IndexColumns = IndexColumns(),
    decimals: int | None = None,
) -> DataFrame:
    """Answer every row of ``queries`` (id, keywords, k): one row per (id, rank).

    Rows with no keywords or k <= 0 give nothing.  ``documents`` (doc_id,
    doc_name, doc_path) supplies names; by default they come from the index.
    With ``by_blocks``, posting lists are read from their heaviest end until a
    query is settled; otherwise every match is scored.
    ``columns`` names the index's columns, and the answers carry those names.
    ``decimals`` ranks by the rounded score, so that scores which differ only by
    the way they were added up tie; ``doc_rank`` itself is not rounded.
    The answers of distinct queries are stored, so the call runs the search.
    """
    index = columns.read(index)
    asks = store(queries.where((F.size(keywords_col) > 0) & (F.col(k_col) > 0)).select(
        query_id, query_key(keywords_col).alias("_qkey"), F.col(k_col).alias("_k")), "questions")
    # Numbers stand for keyword sets from here on.
    distinct = store(asks.groupBy("_qkey").agg(F.max("_k").alias("_kmax")).withColumn(
        "_q", F.monotonically_increasing_id()), "distinct_queries")
    terms = distinct.select("_q", "_kmax", F.explode(F.split("_qkey", " ")).alias("token"))
    postings = index.select("token", "doc_id", "tf_idf")
    docs = documents if documents is not None else index.select(*DOC_COLUMNS).distinct()
    if tie_col != "doc_id":
        postings = postings.join(docs.select("doc_id", tie_col).distinct(), "doc_id")
    best = _search_lists(terms, postings, tie_col, decimals) if by_blocks else _best(
        _score_all(terms, postings, tie_col), decimals, tie_col)
    found = best.select("_q", "rank", "doc_id", "doc_rank").join(distinct, "_q").where(F.col("rank") <= F.col("_kmax"))
    named = store(found.join(docs.select(*DOC_COLUMNS), "doc_id").select("_qkey", "rank", *DOC_COLUMNS, "doc_rank"), "answers")
    answers = asks.join(named, "_qkey").where(F.col("rank") <= F.col("_k"))
    return columns.name(answers.select(query_id, "rank", *DOC_COLUMNS, "doc_rank"))


def number_results(results: DataFrame, pos_col: str = "rank") -> DataFrame:
    """The prompt's listing line: space, position, dot, space, name, tab, path."""
    return results.withColumn(
        "line", F.format_string(" %d. %s\t%s", F.col(pos_col), F.col("doc_name"), F.col("doc_path"))
    )
