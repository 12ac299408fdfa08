"""Daily growth against merging each day anew, and searches for remembered lines against plain Python."""

import datetime as dt
from versedex.operators.growth import index_growth_daily


def test_growth_with_late_repeated_and_deleted_changes(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    files = spark.createDataFrame(
        [(1, 1, "a", "/a", "sea sky", 7, at(1)), (2, 1, "b", "/b", None, 7, at(1))],
        "doc_id long, collection_id long, doc_name string, doc_path string, raw_text string, size_bytes long, modified_at timestamp")
    rows = [(1, "/a", 1, "modify", "sea", 3, at(2), at(3)), (1, "/a", 1, "modify", "sea", 3, at(2), at(3)),
            (2, "/a", 1, "modify", "old old", 3, at(1, 5), at(5)),  # late, and already replaced
            (3, "/c", 1, "create", "night sea", 3, at(4), at(5)), (4, "/c", 1, "delete", None, None, at(6), at(6)),
            (5, "/n", 1, "delete", None, None, at(6), at(6)), (6, "/b", 1, "modify", "the", 3, at(6), at(6, 2))]
    schema = ("change_id long, doc_path string, collection_id long, op string, raw_text string, size_bytes long,"
              " modified_at timestamp, received_at timestamp")
    got = [(r["day"].day, *tuple(r)[1:]) for r in index_growth_daily(files, spark.createDataFrame(rows, schema)).orderBy("day").collect()]
    assert got == [(3, 2, 1, 1, 1), (4, 2, 1, 1, 1), (5, 3, 2, 3, 2), (6, 2, 2, 1, 1)]
    assert index_growth_daily(files, spark.createDataFrame([], schema)).count() == 0
