"""Token correspondence compared with a plain version that encodes whole texts."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from versedex.llm import alignment

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, pairs int, row string"  # two columns are named like inner ones


def plain(texts):
    """Tokens, groups and links of every text, by loops over whole encodings."""
    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    sides = alignment._pair(FIRST, SECOND).sides
    found = []
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        spelled = [[side.tokens[i] for i in some] for side, some in zip(sides, ids)]
        if text and any(b"".join(s) != (" " + text).encode() for s in spelled):
            ids, spelled = [[], []], [[], []]
        ends = [list(accumulate(map(len, s))) for s in spelled]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in shared]
        for k in (0, 1):
            for i, end in zip(ids[k], ends[k]):
                groups[bisect_left(shared, end)][k].append(i)
        found.append((ids, groups, Counter((a, b) for g in groups for a in g[0] for b in g[1])))
    counts = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for ids, groups, links in found:
        listing = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (*map(len, ids), len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
               sum(n * counts[p] for p, n in links.items()), hashlib.sha256(listing.encode()).hexdigest() if listing else "")


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 0.002])
def test_correspondence_equals_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # all counts sent out, or most joined
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 5_000)
    random.seed(3)
    parts = ["river", " ", "  ", "\n", "\t", "\r\n", "é", "ñandú", "😀", "<|endoftext|>", "<s>", "'s", "12", "!!", "\xa0", "　",
             "\x1c", "▁", "ﬁ", "=" * 40, " " * 20, "unbelievably", "中文"]
    texts = [None, "", " ", "same words", "same words", "x" * 50_000, "word " * 20_000,
             *("".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(300))]
    docs = spark.createDataFrame([(i if i else None, t, 1, "r") for i, t in enumerate(texts)], SCHEMA)
    got = alignment.token_correspondence(docs, FIRST, SECOND).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    want = [(i if i else None, *row) for i, row in enumerate(plain(texts))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_an_empty_table_gives_no_rows(spark):
    assert alignment.token_correspondence(spark.createDataFrame([], SCHEMA), FIRST, SECOND).count() == 0


def test_texts_and_links_are_worked_on_in_small_blocks():
    """What a task holds at once must not grow with the batches it is given."""
    pair = alignment._pair(FIRST, SECOND)
    batch = pa.RecordBatch.from_pydict({"text": ["".join(f"word{i} " for i in range(200))] * 3_000})
    before, most = pa.total_allocated_bytes(), 0
    for block in alignment._blocks(batch, "text"):
        tokens = pair.encode(block["text"].to_pylist())
        groups = alignment._groups(pair, tokens)
        most = max(most, pa.total_allocated_bytes() - before + sum(g.nbytes for g in (*groups[0], groups[1])))
    assert most < 30_000_000
