"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""


import duckdb
import pytest

from versedex.plans import stats
from versedex.plans.reference_sql import render

TABLES = ("collections", "lyric_files", "file_changes", "token_lists", "search_log",
          "relevance_grades", "genre_tags", "search_timings", "documents")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_collection_term_profile_matches_reference_sql(spark, data_dir):
    """Weights by rank agree within 1e-9; tokens may differ only among weights
    tied with the last one kept."""
    root = f"{data_dir}/sf0.01"
    got, want = {}, {}
    for r in stats.collection_term_profile(spark, root).collect():
        got.setdefault(r[0], []).append((r[1], r[2], r[3]))
    for r in duck(root, render("collection_term_profile")):
        want.setdefault(r[0], []).append((r[1], r[2], r[3]))
    assert set(got) == set(want)
    for cid, rows_w in want.items():
        a, b = sorted(got[cid]), sorted(rows_w)
        assert [x[0] for x in a] == [x[0] for x in b]
        for (_, _, wa), (_, _, wb) in zip(a, b):
            assert abs(wa - wb) <= 1e-9 * max(1.0, abs(wb))
        last = b[-1][2]
        tol = 1e-9 * max(1.0, abs(last))
        assert {t for _, t, w in a if abs(w - last) > tol} == {t for _, t, w in b if abs(w - last) > tol}
