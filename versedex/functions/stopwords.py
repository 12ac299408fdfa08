"""English stop words, as shipped with Spark ML.

The analyzer removes Spark's default English stop list plus two extra words.
The list is taken from Spark itself so that it always matches the running
version; ``spark_english_stop_words`` reads it through the public
``StopWordsRemover`` API when a session is active and otherwise straight from
the ``spark-mllib`` jar, which is what lets SQL be generated without a JVM.
"""

from __future__ import annotations

import functools
import glob
import os
import zipfile

# Words removed in addition to Spark's English list.
EXTRA_STOP_WORDS = ("till", "since")

_RESOURCE = "org/apache/spark/ml/feature/stopwords/english.txt"


def _jar_candidates() -> list[str]:
    roots = []
    if os.environ.get("SPARK_HOME"):
        roots.append(os.path.join(os.environ["SPARK_HOME"], "jars"))
    try:
        import pyspark

        roots.append(os.path.join(os.path.dirname(pyspark.__file__), "jars"))
    except ImportError:
        pass
    found = []
    for root in roots:
        found.extend(sorted(glob.glob(os.path.join(root, "spark-mllib_*.jar"))))
    return found


@functools.lru_cache(maxsize=1)
def _from_jar() -> tuple[str, ...]:
    for jar in _jar_candidates():
        with zipfile.ZipFile(jar) as zf:
            if _RESOURCE in zf.namelist():
                text = zf.read(_RESOURCE).decode("utf-8")
                return tuple(w for w in text.split("\n") if w)
    raise FileNotFoundError("spark-mllib jar with the English stop word list not found")


def spark_english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop words, in the order Spark ships them."""
    from pyspark.sql import SparkSession

    if SparkSession.getActiveSession() is not None:
        return spark_stop_words("english")
    return _from_jar()


def spark_stop_words(language: str) -> tuple[str, ...]:
    """Spark ML's stop words of a language, named in English and lower case.
    Needs an active session."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def default_stop_words() -> tuple[str, ...]:
    """The analyzer's stop list: Spark's English words plus ``till`` and ``since``."""
    return spark_english_stop_words() + EXTRA_STOP_WORDS
