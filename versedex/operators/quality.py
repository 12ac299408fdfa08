"""Data-quality checks on the lyric tables.

Reference checks aggregate first and join second: the distinct values of a
foreign key (with their row counts, summed map-side) are anti-joined to the
keys they should point to, so a value repeated on a third of the rows is one
row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords
from versedex.operators.analyze import with_raw_words
from versedex.operators.topk import top_k_per_group

GENRES = ("folk", "country", "blues", "gospel", "rock", "pop", "ballad", "lullaby")


def validate_lyric_files(files: DataFrame) -> DataFrame:
    """Every file with ``reason``: null when it passes, else the first failing
    check of unreadable, no_tokens, size_mismatch."""
    raw = with_raw_words(files)
    reason = (
        F.when(F.col("raw_text").isNull(), "unreadable")
        .when(F.col("n_raw") == 0, "no_tokens")
        .when(
            F.col("size_bytes").isNotNull()
            & (F.col("size_bytes") != F.octet_length(F.col("raw_text"))),
            "size_mismatch",
        )
    )
    return raw.withColumn("reason", reason).drop("raw_words", "n_raw")


def dangling_references(source: DataFrame, column: str, targets: DataFrame, target_key: str,
                        label: str) -> DataFrame:
    """Non-null values of ``column`` with no match in ``targets``, with row counts."""
    counted = (
        source.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    keys = targets.select(F.col(target_key).alias("bad_value")).distinct()
    return counted.join(keys, "bad_value", "left_anti").select(
        F.lit(label).alias("source"), "bad_value", "row_count"
    )


def check_references(files, collections, changes, log, grades, tags) -> DataFrame:
    """Dangling collection and document references in every table that holds one."""
    colls = collections.select("collection_id")
    return (
        dangling_references(files, "collection_id", colls, "collection_id", "lyric_files.collection_id")
        .unionByName(dangling_references(changes, "collection_id", colls, "collection_id",
                                         "file_changes.collection_id"))
        .unionByName(dangling_references(log, "collection_id", colls, "collection_id",
                                         "search_log.collection_id"))
        .unionByName(dangling_references(grades, "doc_id", files, "doc_id", "relevance_grades.doc_id"))
        .unionByName(dangling_references(tags, "doc_id", files, "doc_id", "genre_tags.doc_id"))
    )


def doc_name_conflicts(files: DataFrame) -> DataFrame:
    """Names held by several files, with their paths in code-point order.
    Counting runs first, so only conflicting names have their paths gathered."""
    counts = files.groupBy("doc_name").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") >= 2)
    paths = files.join(counts.select("doc_name"), "doc_name", "left_semi").groupBy("doc_name").agg(
        F.array_sort(F.collect_list("doc_path")).alias("paths")
    )
    return counts.join(paths, "doc_name").select("doc_name", "files", "paths")


def exact_duplicate_documents(files: DataFrame) -> DataFrame:
    """Files whose raw text equals another's.  Texts are grouped by their
    SHA-256 with partial aggregation; the group sizes and smallest ids then
    join back to the files, never gathering a group in one task."""
    hashed = files.where(F.col("raw_text").isNotNull()).select(
        "doc_id", F.sha2(F.col("raw_text"), 256).alias("_h")
    )
    groups = (
        hashed.groupBy("_h")
        .agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return hashed.join(groups, "_h").select("doc_id", "group_id", "group_size")


def resolve_genre_labels(tags: DataFrame, files: DataFrame) -> DataFrame:
    """One genre per tagged file: editors' tags win over the rest; the most
    frequent genre wins, then the most recently tagged, then the name."""
    genre = F.lower(F.trim(F.col("genre")))
    usable = (
        tags.select("doc_id", genre.alias("genre"), "source", "tagged_at")
        .where(F.col("genre").isin(list(GENRES)))
        .join(files.select("doc_id"), "doc_id", "left_semi")
    )
    per_doc = usable.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("tags"), F.max((F.col("source") == "editor").cast("int")).alias("_ed")
    )
    counting = usable.join(per_doc, "doc_id").where((F.col("_ed") == 0) | (F.col("source") == "editor"))
    per_genre = counting.groupBy("doc_id", "genre").agg(
        F.count(F.lit(1)).alias("_n"), F.max("tagged_at").alias("_latest")
    )
    best = per_genre.groupBy("doc_id").agg(
        F.min_by("genre", F.struct(-F.col("_n"), -F.unix_micros("_latest"), F.col("genre"))).alias("genre")
    )
    return best.join(per_doc, "doc_id").select("doc_id", "genre", "tags")


def judge_agreement(grades: DataFrame) -> DataFrame:
    """Per query, pairs graded twice or more, how many disagree, and the widest spread."""
    pairs = (
        grades.where(F.col("grade").isNotNull())
        .groupBy("query_text", "doc_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("grade").alias("_lo"), F.max("grade").alias("_hi"))
        .where(F.col("_n") >= 2)
    )
    return pairs.groupBy("query_text").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum((F.col("_lo") != F.col("_hi")).cast("long")).alias("disagreeing"),
        F.max(F.col("_hi") - F.col("_lo")).cast("int").alias("max_spread"),
    )


def resolved_grades(grades: DataFrame) -> DataFrame:
    """Latest non-null grade per (query_text, doc_id), ties by larger grade_id."""
    return (
        grades.where(F.col("grade").isNotNull())
        .groupBy("query_text", "doc_id")
        .agg(F.max_by("grade", F.struct("graded_at", "grade_id")).alias("grade"))
    )


def graded_queries(grades: DataFrame, k: int) -> DataFrame:
    """The distinct graded query texts, ready for a batch search of depth ``k``."""
    return grades.select("query_text").distinct().select(
        "query_text", extract_keywords("query_text").alias("keywords"), F.lit(k).alias("k"))


def _gain(grade: str) -> Column:
    """What a grade is worth at its rank."""
    return F.sum((F.pow(F.lit(2.0), F.col(grade)) - 1.0) / F.log2(F.col("rank") + 1.0))


def answer_quality(answers: DataFrame, grades: DataFrame, k: int) -> DataFrame:
    """Results, precision and nDCG at k per graded query.  ``answers`` has
    query_text, rank and doc_id; an ungraded answer counts as grade 0."""
    got = (
        answers.join(grades, ["query_text", "doc_id"], "left")
        .select("query_text", "rank", F.coalesce("grade", F.lit(0)).alias("_g"))
        .groupBy("query_text")
        .agg(
            F.count(F.lit(1)).cast("int").alias("results"),
            (F.sum((F.col("_g") >= 2).cast("int")) / F.lit(float(k))).alias("precision_at_5"),
            _gain("_g").alias("_dcg"),
        )
    )
    best = top_k_per_group(grades, ["query_text"], [F.desc("grade"), F.col("doc_id")], k)
    ideal = best.groupBy("query_text").agg(_gain("grade").alias("_idcg"))
    return ideal.join(got, "query_text", "left").select(
        "query_text",
        F.coalesce("results", F.lit(0)).alias("results"),
        F.coalesce("precision_at_5", F.lit(0.0)).alias("precision_at_5"),
        F.when(F.col("_idcg") > 0, F.coalesce("_dcg", F.lit(0.0)) / F.col("_idcg")).otherwise(0.0).alias("ndcg_at_5"),
    )
