"""Column-level building blocks: text cleaning, tokenizing and keywords."""

from versedex.functions.keywords import extract_keywords, query_key
from versedex.functions.stopwords import default_stop_words, spark_english_stop_words
from versedex.functions.text import (
    CONTRACTION_PATTERNS,
    remove_stop_words,
    strip_contractions,
    strip_punctuation,
    tokenize,
)

__all__ = [
    "CONTRACTION_PATTERNS",
    "default_stop_words",
    "extract_keywords",
    "query_key",
    "remove_stop_words",
    "spark_english_stop_words",
    "strip_contractions",
    "strip_punctuation",
    "tokenize",
]
