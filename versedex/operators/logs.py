"""Search-log analytics: cleaning, keyword use, clients, sessions, trends.

The log is large and skewed (one monitoring client holds about a tenth of all
rows, and popular queries repeat), so every aggregate here is a plain
``groupBy`` with map-side partial aggregation, and windows only see rows
already summed per client and half hour, or per query and observed time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versedex.functions.keywords import extract_keywords, query_key
from versedex.functions.time import utc_date, utc_week_start
from versedex.operators.topk import top_k_per_group

DEFAULT_K = 5
SESSION_GAP_US = 30 * 60 * 1_000_000


LOG_COLUMNS = ("log_id", "client_id", "user_input", "max_results", "collection_id", "asked_at", "logged_at")


def distinct_log(log: DataFrame, columns: Sequence[str] = LOG_COLUMNS) -> DataFrame:
    """The given columns of each logged search once; redelivered rows are identical copies."""
    return log.select(*columns).distinct()


def clean_search_log(log: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Distinct log rows with keywords, effective k, blank and late flags."""
    kw = extract_keywords("user_input")
    return distinct_log(log).select(
        "log_id",
        "client_id",
        kw.alias("keywords"),
        F.coalesce(F.col("max_results"), F.lit(default_k)).alias("k"),
        (F.size(kw) == 0).alias("blank"),
        "collection_id",
        "asked_at",
        "logged_at",
        (F.col("logged_at") > F.col("asked_at") + F.expr("INTERVAL 1 HOUR")).alias("late"),
    )


def keyword_uses(clean: DataFrame) -> DataFrame:
    """One row per (log row, keyword); keywords are already distinct per row."""
    return clean.select("log_id", "client_id", "asked_at", F.explode("keywords").alias("keyword"))


def keyword_popularity_daily(clean: DataFrame) -> DataFrame:
    """Distinct log rows using each keyword, per UTC day of the query."""
    return (
        keyword_uses(clean)
        .groupBy(utc_date("asked_at").alias("log_date"), "keyword")
        .agg(F.count(F.lit(1)).alias("queries"))
    )


def top_queries(clean: DataFrame, limit: int = 100) -> DataFrame:
    """Most frequent keyword sets; a fixed-size report."""
    counted = (
        clean.where(F.size("keywords") > 0)
        .groupBy(query_key("keywords").alias("query_key"))
        .agg(F.count(F.lit(1)).alias("queries"), F.countDistinct("client_id").alias("clients"))
    )
    best = counted.orderBy(F.desc("queries"), "query_key").limit(limit)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("queries"), "query_key")))
    return ranked.select("rank", "query_key", "queries", "clients")


def client_daily_usage(clean: DataFrame) -> DataFrame:
    """Per client and UTC day: queries, blank queries and distinct keywords."""
    day = utc_date("asked_at").alias("log_date")
    rows = clean.groupBy("client_id", day).agg(
        F.count(F.lit(1)).alias("queries"), F.sum(F.col("blank").cast("long")).alias("blank")
    )
    distinct_kw = (
        keyword_uses(clean)
        .groupBy("client_id", utc_date("asked_at").alias("log_date"))
        .agg(F.countDistinct("keyword").alias("distinct_keywords"))
    )
    return rows.join(distinct_kw, ["client_id", "log_date"], "left").select(
        "client_id", "log_date", "queries", "blank",
        F.coalesce("distinct_keywords", F.lit(0)).cast("long").alias("distinct_keywords"),
    )


def _in_sessions(half_hours: DataFrame) -> DataFrame:
    """Number the sessions of each client, from the first and last search of every half hour."""
    by_time = Window.partitionBy("client_id").orderBy("_start")
    gap = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(by_time))
    opened = half_hours.withColumn("_open", F.coalesce((gap > SESSION_GAP_US).cast("int"), F.lit(1)))
    return opened.withColumn("_session", F.sum("_open").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))


def client_search_sessions(clean: DataFrame) -> DataFrame:
    """Sessions of each client: a gap of more than thirty minutes splits them.

    Two searches in the same half hour are always in one session, so rows are
    first summed per client and half hour.  What one client brings to the window
    is then bounded by the time the log spans, however many searches it sent."""
    half_hours = clean.groupBy("client_id", F.expr(f"unix_micros(asked_at) div {SESSION_GAP_US}").alias("_slot")).agg(
        F.min("asked_at").alias("_start"), F.max("asked_at").alias("_end"),
        F.count(F.lit(1)).alias("_queries"), F.sum(F.col("blank").cast("long")).alias("_blank"),
    )
    return _in_sessions(half_hours).groupBy("client_id", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_queries").alias("queries"), F.sum("_blank").alias("blank"),
    ).drop("_session")


def next_query_suggestions(log: DataFrame, vocabulary: DataFrame, limit: int = 5) -> DataFrame:
    """For each query, those that most clients turned to right after it in a session.

    Steps within a half hour and steps from one half hour to the next are found
    apart, so that no window holds all searches of a client.  Only queries with a
    word of ``vocabulary`` (``token``) are suggested, as others find nothing."""
    asked = distinct_log(log, ("log_id", "client_id", "asked_at", "user_input")).select(
        "log_id", "client_id", "asked_at", query_key(extract_keywords("user_input")).alias("query_key"),
        F.expr(f"unix_micros(asked_at) div {SESSION_GAP_US}").alias("_slot"))
    search = F.when(F.col("query_key") != "", F.struct("asked_at", "log_id", "query_key"))
    half_hours = _in_sessions(asked.groupBy("client_id", "_slot").agg(
        F.min("asked_at").alias("_start"), F.max("asked_at").alias("_end"),
        F.min(search).alias("_first"), F.max(search).alias("_last"))).where("_first is not null")
    session = Window.partitionBy("client_id", "_session").orderBy("_start")
    between = half_hours.select("client_id", F.lag("_last.query_key").over(session).alias("query_key"),
                                F.col("_first.query_key").alias("next_query"))
    half_hour = Window.partitionBy("client_id", "_slot").orderBy("asked_at", "log_id")
    within = asked.where("query_key <> ''").select("client_id", F.lag("query_key").over(half_hour).alias("query_key"),
                                                   F.col("query_key").alias("next_query"))
    counts = between.unionByName(within).where("query_key <> next_query").distinct().groupBy("query_key", "next_query").agg(
        F.count(F.lit(1)).alias("clients"))
    answered = counts.select("next_query").distinct().withColumn("token", F.explode(F.split("next_query", " "))).join(
        vocabulary.select("token"), "token", "left_semi").select("next_query").distinct()
    steps = counts.join(answered, "next_query", "left_semi")
    return top_k_per_group(steps, ["query_key"], [F.desc("clients"), F.col("next_query")], limit).select(
        "query_key", "rank", "next_query", "clients")


def trending_keywords_weekly(clean: DataFrame, limit: int = 10) -> DataFrame:
    """Per week, the keywords whose use grew most over the previous week."""
    weekly = (
        keyword_uses(clean)
        .groupBy(utc_week_start("asked_at").alias("week_start"), "keyword")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    first_week = clean.agg(F.min(utc_week_start("asked_at")).alias("_first"))
    prev = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "keyword", F.col("uses").alias("_prev")
    )
    growth = (
        weekly.join(prev, ["week_start", "keyword"], "left")
        .crossJoin(F.broadcast(first_week))  # one row
        .where(F.col("week_start") > F.col("_first"))
        .withColumn("growth", F.col("uses") - F.coalesce("_prev", F.lit(0)))
        .where(F.col("growth") > 0)
    )
    ranked = top_k_per_group(growth, ["week_start"], [F.desc("growth"), F.col("keyword")], limit)
    return ranked.select("week_start", "rank", "keyword", "uses", "growth")


def approx_daily_distinct_keywords(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keywords per UTC day."""
    return (
        keyword_uses(clean)
        .groupBy(utc_date("asked_at").alias("log_date"))
        .agg(F.approx_count_distinct("keyword", rsd).cast("double").alias("keywords_estimate"))
    )


def keyword_counts(clean: DataFrame) -> DataFrame:
    """Log rows using each keyword, counted with map-side partial sums."""
    return keyword_uses(clean).groupBy("keyword").agg(F.count(F.lit(1)).alias("queries"))


def top_keywords(clean: DataFrame, limit: int = 20) -> DataFrame:
    """The most used keywords.  Partial counts make the exact count as cheap
    as a sketch here, so the estimate carries no error."""
    best = keyword_counts(clean).orderBy(F.desc("queries"), "keyword").limit(limit)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("queries"), "keyword")))
    return ranked.select("rank", "keyword", F.col("queries").cast("double").alias("queries_estimate"))


def search_latency(log: DataFrame, timings: DataFrame) -> DataFrame:
    """Exact median and 95th percentile answering time per keyword set and head depth.

    Runs are first counted per observed time, so a query that a probe repeats
    endlessly is ranked by its distinct times, not by its runs."""
    keys = log.select("log_id", query_key(extract_keywords("user_input")).alias("query_key")).where(
        "query_key <> ''").distinct()
    times = timings.where("took_us is not null").join(keys, "log_id").groupBy(
        "query_key", "head_depth", "took_us").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("query_key", "head_depth")
    upto = group.orderBy("took_us").rowsBetween(Window.unboundedPreceding, 0)
    counted = times.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_runs", F.sum("_n").over(group))
    return counted.groupBy("query_key", "head_depth").agg(
        F.max("_runs").alias("runs"),
        F.min(F.when(F.col("_upto") * 100 >= F.col("_runs") * 50, F.col("took_us"))).alias("p50_us"),
        F.min(F.when(F.col("_upto") * 100 >= F.col("_runs") * 95, F.col("took_us"))).alias("p95_us"),
    )
