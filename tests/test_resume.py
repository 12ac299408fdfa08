"""Jobs resume after a stop without losing or repeating work."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from versedex.plans.corpus import per_collection_index, write_index_per_collection

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LOG_SCHEMA = ("log_id long, client_id long, user_input string, max_results int, collection_id long, "
              "asked_at timestamp, logged_at timestamp")


def test_per_collection_index_resumes(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/lyric_files.parquet")
    ids = sorted(r[0] for r in files.select("collection_id").distinct().collect())
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/index"
    # A first run that stopped after two collections.
    write_index_per_collection(spark, files.where(F.col("collection_id").isin(ids[:2])), table)
    first = {c: os.path.getmtime(f"{table}/collection_id={c}") for c in ids[:2]}
    out = write_index_per_collection(spark, files, table)
    assert {c: os.path.getmtime(f"{table}/collection_id={c}") for c in ids[:2]} == first
    cols = ["collection_id", "doc_id", "token", "tf_idf"]
    got = sorted(tuple(r) for r in out.select(*cols).collect())
    want = sorted(tuple(r) for r in per_collection_index(files).select(*cols).collect())
    assert got == want


def log_rows(start, n, repeat_from=None):
    rows = []
    for i in range(start, start + n):
        t = T0 + dt.timedelta(minutes=i)
        rows.append((i, i % 3, "" if i % 4 == 0 else "kes love", None, None, t, t))
    if repeat_from is not None:  # redelivered copies of earlier rows, made up for the test
        rows += [r for r in log_rows(repeat_from, 3)]
    return rows
