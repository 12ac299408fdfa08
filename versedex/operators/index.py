"""The word-weight index: one TF-IDF weight per (document, token).

``build_index`` runs the analyzer, the weighting and the projection that search
needs.  It returns the index unsorted: search only filters and aggregates it,
and a global sort would cost a range shuffle of every posting.  ``sorted_index``
adds the published order (id ascending, weight descending, token ascending).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versedex.operators.analyze import analyzed_files
from versedex.operators.weighting import size_and_uniqueness, weigh
from versedex.session import store

INDEX_COLUMNS = ("doc_id", "doc_name", "doc_path", "token", "tf_idf")


@dataclass
class Index:
    """An index and the corpus it was built from, both stored in the shared folder."""

    docs: DataFrame  # kept documents: doc_id, doc_name, doc_path, ..., n_raw, words
    n: int  # N, the number of kept documents
    postings: DataFrame  # doc_id, doc_name, doc_path, token, tf, df, idf, tf_idf

    @property
    def table(self) -> DataFrame:
        """The five-column index used by search."""
        return self.postings.select(*INDEX_COLUMNS)


def build_index(
    files: DataFrame,
    text_col: str = "raw_text",
    keep: Sequence[str] = ("doc_id", "doc_name", "doc_path"),
    patterns: Sequence[str] | None = None,
    stop_words: Iterable[str] | Mapping[str, Iterable[str]] | None = None,
    language_col: str | None = None,
) -> Index:
    """Analyze and weigh ``files`` keyed by a unique id, the first of ``keep``.

    With ``language_col``, ``stop_words`` maps languages to their stop lists.

    The index rows carry the ``keep`` columns (name, path, and any other
    per-document column such as the collection) through the term-frequency
    aggregate; they are functions of the id, so no join back is needed.
    """
    docs = store(analyzed_files(files, text_col, keep, patterns, stop_words, language_col), "analyzed").where(F.col("n_raw") > 0)
    n, unique = size_and_uniqueness(docs, keep[0])
    return Index(docs=docs, n=n, postings=store(weigh(docs, "words", tuple(keep), n, unique), "postings", look_up="token"))


def sorted_index(index: DataFrame) -> DataFrame:
    """The index in published order: id ascending, weight descending, token ascending."""
    return index.orderBy("doc_id", F.desc("tf_idf"), "token")
