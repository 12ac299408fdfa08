"""Help while typing a search: completions, and words that a typo was meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords
from versedex.functions.text import PUNCTUATION_PATTERN, remove_stop_words
from versedex.operators.topk import top_k_per_group


def query_completions(log: DataFrame, vocabulary: DataFrame, k: int = 5) -> DataFrame:
    """For each beginning of a typed query, the k longer queries most clients typed.

    Only queries with a word of ``vocabulary`` (token) count, as others find nothing."""
    typed = log.select(F.array_join(extract_keywords("user_input"), " ").alias("completion"), "client_id")
    clients = typed.where("completion <> ''").groupBy("completion").agg(F.countDistinct("client_id").alias("clients"))
    useful = clients.select("completion", F.explode(F.split("completion", " ")).alias("token")).join(
        vocabulary, "token", "left_semi").select("completion").distinct()
    counted = clients.join(useful, "completion", "left_semi").where(F.length("completion") > 1)
    starts = counted.select(
        "completion", "clients", F.explode(F.sequence(F.lit(1), F.length("completion") - 1)).alias("_n")
    ).select(F.expr("left(completion, _n)").alias("prefix"), "completion", "clients")
    best = top_k_per_group(starts, ["prefix"], [F.desc("clients"), F.col("completion")], k)
    return best.select("prefix", "rank", "completion", "clients")


def unknown_words(log: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Typed words that the index lacks, cleaned as the index cleans them, with
    the number of log rows that typed them.  Stop words are left out."""
    cleaned = F.transform(extract_keywords("user_input"),
                          lambda w: F.lower(F.regexp_replace(w, PUNCTUATION_PATTERN, "")))
    return (
        log.select("log_id", F.explode(remove_stop_words(cleaned)).alias("word"))
        .where("word <> ''")
        .distinct()
        .groupBy("word").agg(F.count(F.lit(1)).alias("queries"))
        .join(vocabulary.select(F.col("token").alias("word")), "word", "left_anti")
    )


def _without_one(df: DataFrame, word: str) -> DataFrame:
    """Each row once per character of ``word``, with that position and the rest of the word."""
    return df.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length(word)))).withColumn(
        "_rest", F.expr(f"concat(left({word}, _at - 1), substring({word}, _at + 1))"))


def suggest_spellings(unknown: DataFrame, vocabulary: DataFrame, k: int = 3) -> DataFrame:
    """The k most widespread index tokens one edit away from each unknown word.

    ``vocabulary`` has token and df.  Every kind of edit is an equality join.
    Where many tokens fit one word (an insertion or a replacement at one place),
    only the k best can be suggested, so the rest are cut before the join."""
    order = [F.desc("df"), F.col("token")]
    words = unknown.select("word")
    cut_words, cut_tokens = _without_one(words, "word"), _without_one(vocabulary, "token")
    swapped = words.where(F.length("word") > 1).withColumn(
        "_at", F.explode(F.sequence(F.lit(1), F.length("word") - 1))).select("word", F.expr(
            "concat(left(word, _at - 1), substring(word, _at + 1, 1), substring(word, _at, 1), "
            "substring(word, _at + 2))").alias("token"))
    shorter = cut_words.select("word", F.col("_rest").alias("token"))
    reached = shorter.unionByName(swapped).join(vocabulary, "token")
    longer = top_k_per_group(cut_tokens.select("_rest", "token", "df").distinct(), ["_rest"], order, k).select(
        F.col("_rest").alias("word"), "token", "df").join(words, "word", "left_semi")
    replaced = cut_words.join(top_k_per_group(cut_tokens, ["_rest", "_at"], order, k), ["_rest", "_at"])
    found = reached.unionByName(longer).unionByName(replaced.select("word", "token", "df")).distinct()
    best = top_k_per_group(found, ["word"], order, k)
    return best.join(unknown, "word").select("word", "rank", F.col("token").alias("suggestion"), "df", "queries")
