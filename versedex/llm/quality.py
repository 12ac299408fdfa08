"""Document quality rules, and verdicts on whole hosts.

``measure`` counts words, symbols and repetition in every text.  ``judge``
then looks at hosts: it counts how many documents of each host break the
rules, shrinks that rate towards the usual rate with a beta prior fitted to
all hosts, and rejects every document of a host that fails far more than usual.
A host with few documents is therefore not condemned by one bad page.

Defined results: a null text has no words and breaks the rules; documents
without a host get no host verdict; repeated rows count as often as they
occur; an empty table gives an empty result.  All columns of the input are
carried along; one named ``quality_report`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.llm.tables import carried, keep

REPORT = "quality_report"
#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = r"[ \t-\r]"
_SYMBOLS = r"[#*$%&|<>]"


def measure(docs: DataFrame, text: str = "text", min_words: int = 50,
            max_repeated_percent: int = 50) -> DataFrame:
    """Add the struct ``quality_report`` with the counts of each text and ``base_failed``.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text.  Windows are hashed, and each hash carries its
    position in its low bits, so that one sort brings equal windows together."""
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(" \t\n\x0b\x0c\r"))
    steps = docs.select(
        carried(docs, REPORT),
        F.array_remove(F.split(trimmed, _SPACE + "+"), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"),
        F.regexp_count(whole, F.lit(_SYMBOLS)).cast("long").alias("_symbols"),
        (F.length(whole) - F.regexp_count(whole, F.lit(_SPACE))).cast("long").alias("_word_chars"))
    # Positions fit below the lowest power of two above the number of words.
    steps = steps.withColumns({
        "_room": F.pow(F.lit(2), F.ceil(F.log2(F.size("_words") + F.lit(2)))).cast("long"),
        "_codes": F.transform("_words", lambda word: F.xxhash64(word)),
        "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    room, codes = F.col("_room"), F.col("_codes")
    steps = steps.withColumn("_windows", F.sort_array(F.transform(
        F.slice(codes, 1, F.greatest(F.size(codes) - 2, F.lit(0))),
        lambda code, i: F.xxhash64(code, F.get(codes, i + 1), F.get(codes, i + 2))
        .bitwiseAND(-room).bitwiseOR(F.coalesce(i.cast("long"), F.lit(0))))))
    steps = steps.withColumn("_again", _equal_to(F.col("_windows"), -1, codes, room))
    steps = steps.withColumn("_starts", F.when(F.size("_again") > 0, F.concat(
        "_again", _equal_to(F.col("_windows"), 1, codes, room))).otherwise(F.col("_again")))
    repeated_words = F.size(F.array_distinct(F.flatten(F.transform(
        "_starts", lambda code: F.transform(
            F.array(*map(F.lit, range(3))), lambda k: code.bitwiseAND(room - 1) + k))))).cast("long")
    steps = steps.withColumns({"_n_words": F.size(codes).cast("long"), "_n_repeat_words": repeated_words})
    failed = (F.col("_n_words") < min_words) | (
        100 * F.col("_n_repeat_words") > max_repeated_percent * F.col("_n_words"))
    report = F.struct(
        F.col("_n_words").alias("n_words"), F.col("_word_chars").alias("word_chars"),
        F.col("_symbols").alias("n_symbols"), F.col("_n_dup_lines").alias("n_dup_lines"),
        F.col("_n_repeat_words").alias("n_repeat_words"), failed.alias("base_failed"))
    return steps.select("row.*", report.alias(REPORT))


def _equal_to(ordered: Column, step: int, codes: Column, room: Column) -> Column:
    """The sorted windows that hold the same words as the one ``step`` places further."""
    def word(window: Column, k: int) -> Column:
        return F.get(codes, window.bitwiseAND(room - 1).cast("int") + k)

    def same(a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b).between(F.lit(0), room - 1) & (word(a, 0) == word(b, 0)) & (
            word(a, 1) == word(b, 1)) & (word(a, 2) == word(b, 2))

    return F.filter(ordered, lambda window, i: F.coalesce(same(window, F.get(ordered, i + step)), F.lit(False)))


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures, shrunk failure rate and the usual rate of every host.

    The prior's mean is the failure rate of all documents.  Its weight, in
    documents, follows from how much the hosts' own rates differ."""
    hosts = (measured.filter(F.col(f"`{host}`").isNotNull()).groupBy(F.col(f"`{host}`").alias("host"))
             .agg(F.count("*").alias("n_docs"),
                  F.count_if(F.col(f"{REPORT}.base_failed")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    total = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                      F.var_pop(rate).alias("spread")).first()
    mean, spread = total["mean"] or 0.0, total["spread"] or 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread else 1.0
    return hosts.withColumns({
        "rate": (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight), "usual": F.lit(mean)})


def judge(measured: DataFrame, host: str = "source", max_odds: float = 8.0) -> DataFrame:
    """Add ``kept`` to the report: the document passes the rules and its host is trusted.

    A host is rejected when the odds that its documents fail, by its shrunk rate,
    are more than ``max_odds`` times the usual odds.  Where one document in ten
    fails, that is a host where about half do."""
    measured = keep(measured, "quality")
    # As a table of known size it can be sent to the documents, which then stay where they are.
    rejected = keep(host_rates(measured, host).filter(
        F.col("rate") * (1 - F.col("usual")) > max_odds * F.col("usual") * (1 - F.col("rate"))).select(
        F.col("host").alias("rejected")), "hosts")
    kept = ~F.col("report.base_failed") & F.col("rejected").isNull()
    return (measured.select(carried(measured, REPORT), F.col(REPORT).alias("report"))
            .join(rejected, F.col(f"row.`{host}`") == F.col("rejected"), "left")
            .select("row.*", F.col("report").withField("kept", kept).alias(REPORT)))
