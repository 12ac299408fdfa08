"""The analyzer and keyword extraction on edge strings."""

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords, query_key
from versedex.functions.stopwords import default_stop_words
from versedex.functions.text import strip_contractions, strip_punctuation, tokenize
from versedex.operators.analyze import prepare_words

CASES = [
    ("We'll map Ada's well-known DATA!", ["map", "wellknown", "data"]),
    ("I'd say o'clock", ["id", "say", "oclock"]),
    ("O'Sullivan met O'Reilly", ["ullivan", "met", "illy"]),
    ("shouldn't've gone", ["shouldn", "gone"]),
    ("café's menu", ["cafés", "menu"]),
    ("it’s «fine»", ["it’s", "«fine»"]),
    ("alpha,beta a_b 3.14 $5", ["alphabeta", "ab", "314", "5"]),
    ("  lead\ttab\nline ", ["lead", "tab", "line"]),
    ("The and TILL since", []),
]


def test_analyzer_cases(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)] + [(100, "?!..."), (101, ""), (102, None)]
    df = spark.createDataFrame(rows, "doc_id long, raw_text string")
    got = {r["doc_id"]: r["words"] for r in prepare_words(df).collect()}
    assert set(got) == set(range(len(CASES)))  # blank, punctuation-only and null rows dropped
    for i, (_, words) in enumerate(CASES):
        assert got[i] == words, CASES[i][0]


def test_contraction_passes_run_in_order(spark):
    df = spark.createDataFrame([("shouldn't've",)], "t string")
    assert df.select(strip_contractions("t")).first()[0] == "shouldn'"


def test_no_break_space_does_not_split(spark):
    df = spark.createDataFrame([("a b c",)], "t string")
    assert df.select(tokenize("t")).first()[0] == ["a b", "c"]


def test_stop_list_is_sparks_plus_two(spark):
    words = default_stop_words()
    assert len(words) == len(set(StopWordsRemover.loadDefaultStopWords("english"))) + 2
    assert "till" in words and "since" in words


def test_matches_spark_ml_tokenizer_and_remover(spark):
    texts = [t for t, _ in CASES] + ["Hello  World", "x\x0by"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn(
        "clean", strip_punctuation(strip_contractions("t")))
    ml = RegexTokenizer(inputCol="clean", outputCol="ml_raw", toLowercase=True).transform(df)
    ml = StopWordsRemover(inputCol="ml_raw", outputCol="ml_words",
                          stopWords=list(default_stop_words())).transform(ml)
    ours = prepare_words(ml.withColumn("doc_id", F.monotonically_increasing_id()), text_col="t")
    for r in ours.collect():
        assert r["words"] == r["ml_words"]


@pytest.mark.parametrize("line,expected", [
    ("one", ["one"]), ("one one", ["one"]), ("\tLove,  x love ", ["Love,", " x", "love"]),
    ("", []), (None, []), ("  ", []), ("a\x01 b", ["a", "b"]),
])
def test_keywords(spark, line, expected):
    df = spark.createDataFrame([(line,)], "q string")
    assert df.select(extract_keywords("q")).first()[0] == expected


def test_query_key_ignores_order_and_repeats(spark):
    df = spark.createDataFrame([(["b", "a", "b"],), (["a", "b"],)], "k array<string>")
    assert {r[0] for r in df.select(query_key("k")).collect()} == {"a b"}
