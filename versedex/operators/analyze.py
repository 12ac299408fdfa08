"""The analyzer over DataFrames: raw text to word lists.

``prepare_words`` adds ``raw_words``/``n_raw``/``words`` to any DataFrame with a
text column.  ``analyzed_corpus`` is the form every index build uses.  It
analyzes texts where they are read, without a shuffle, and caches nothing, so
its result always reflects the files as they are.  A caller that passes over the
words more than once persists ``analyzed_files`` and releases it afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.functions.text import (
    remove_stop_words,
    remove_stop_words_by_language,
    strip_contractions,
    strip_punctuation,
    tokenize,
)


def with_raw_words(
    df: DataFrame, text_col: str = "raw_text", patterns: Sequence[str] | None = None
) -> DataFrame:
    """Steps 1-3 of the analyzer: ``raw_words`` and its length ``n_raw``."""
    raw = tokenize(strip_punctuation(strip_contractions(F.col(text_col), patterns)))
    return df.withColumn("raw_words", raw).withColumn("n_raw", F.size("raw_words"))


def prepare_words(
    df: DataFrame,
    text_col: str = "raw_text",
    words_col: str = "words",
    patterns: Sequence[str] | None = None,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Whole analyzer, keeping the input columns: rows without raw tokens are
    dropped, then stop words are removed (so stop-word-only rows stay)."""
    raw = with_raw_words(df, text_col, patterns)
    return (
        raw.where(F.col("n_raw") > 0)
        .withColumn(words_col, remove_stop_words("raw_words", stop_words))
        .drop("raw_words", "n_raw")
    )


def analyzed_files(
    docs: DataFrame,
    text_col: str = "raw_text",
    keep: Sequence[str] = ("doc_id", "doc_name", "doc_path"),
    patterns: Sequence[str] | None = None,
    stop_words: Iterable[str] | Mapping[str, Iterable[str]] | None = None,
    language_col: str | None = None,
) -> DataFrame:
    """All documents as ``keep + [n_raw, words]``, with those that have no raw tokens.

    With ``language_col``, ``stop_words`` maps languages to their stop lists."""
    raw = tokenize(strip_punctuation(strip_contractions(F.col(text_col), patterns)))
    # Raw tokens are projected first: Catalyst does not inline an expensive
    # expression that the next projection uses twice, so the regex chain runs once.
    if language_col is None:
        words, more = remove_stop_words("_raw", stop_words), []
    else:
        words, more = remove_stop_words_by_language("_raw", "_language", stop_words or {}), [
            F.col(language_col).alias("_language")]
    return docs.select(*keep, *more, raw.alias("_raw")).select(
        *keep, F.size("_raw").alias("n_raw"), words.alias("words")
    )


def analyzed_corpus(
    docs: DataFrame,
    text_col: str = "raw_text",
    keep: Sequence[str] = ("doc_id", "doc_name", "doc_path"),
    patterns: Sequence[str] | None = None,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Documents with at least one raw token as ``keep + [n_raw, words]``."""
    return analyzed_files(docs, text_col, keep, patterns, stop_words).where(F.col("n_raw") > 0)
