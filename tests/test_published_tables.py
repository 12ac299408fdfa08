"""Tables that jobs publish under a path of the caller's choice."""

import math

import pytest

from versedex.operators.search import search_documents
from versedex.plans import corpus
from versedex.sinks import publish, read_published


def test_failed_write_leaves_the_table_readable(spark, tmp_path):
    table = str(tmp_path / "t")
    publish(spark.range(3), table)
    with pytest.raises(Exception, match="broken"):
        publish(spark.range(9).selectExpr("if(id < 8, id, raise_error('broken')) as id"), table)
    assert read_published(spark, table).count() == 3


def test_a_folder_is_indexed_and_searched(spark, tmp_path):
    (tmp_path / "songs").mkdir()
    for name, text in (("a.txt", "river river moon"), ("b.txt", "moon road"), ("c d.txt", ""), ("e.txt", "sun")):
        (tmp_path / "songs" / name).write_text(text)
    index = corpus.index_folder(spark, str(tmp_path / "songs"), str(tmp_path / "index"))
    assert index.count() == 5 and index.select("doc_id").distinct().count() == 3
    found = search_documents(index, ["river"], 5).collect()
    assert [r["doc_name"] for r in found] == ["a.txt"]
    assert found[0]["doc_rank"] == pytest.approx(2 * math.log(4 / 2))
