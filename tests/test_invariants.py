"""Invariants and brute-force checks for search reports and estimates."""

import collections

import pytest

from versedex.plans import corpus, stats


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_length_quantiles_within_rank_allowance(spark, root):
    docs = corpus.analyze_text(spark, root).join(
        spark.read.parquet(f"{root}/lyric_files.parquet").select("doc_id", "collection_id"), "doc_id").collect()
    lengths = collections.defaultdict(list)
    for r in docs:
        lengths[r["collection_id"]].append(len(r["words"]))
    for r in stats.approx_length_quantiles(spark, root).collect():
        values = sorted(lengths[r["collection_id"]])
        n = len(values)
        for q, got in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks, (q, got)
            target = q * n
            assert min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * n + 1
