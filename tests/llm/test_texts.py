"""Operators on texts against plain versions, on small tables with odd rows."""

import collections
import os
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from versedex.llm import licenses, mixing, packing, quality, queries, secrets, simhash, token_counts, token_files
from versedex.llm.encoding import TextEncoder
from versedex.session import job_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test, credentials included.
LONG = " ".join(f"word{i % 977} of the" for i in range(9000))
TEXTS = [
    None, "", " \n\t ", "one", "one two", "one two", "a b c a b c a b c\n\na b c\n", LONG, LONG + " end",
    "É ça l'été don't DON'T 12x <|endoftext|> 漢字 👍🏽 é", "secret=token : abcdefgh token = 'abcdef12'",
    "x " + "0af9" * 10 + " AKIA" + "A1" * 10 + " password: short",
    "Intro line without stop***\nReleased under the MIT License.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "s", "kept") for i, text in enumerate(TEXTS)] + [(None, "no id", None, "kept"), (3, "one", "s", "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = collections.Counter(windows)
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(again)


def test_quality_counts_and_carried_columns(docs):
    judged = quality.judge(quality.measure(docs))
    assert judged.columns == [*docs.columns, quality.REPORT]
    rows = judged.collect()
    assert len(rows) == docs.count()
    for row in rows:
        report = row[quality.REPORT]
        assert (report.n_words, report.word_chars, report.n_repeat_words) == _plain_counts(row.text)
        assert not (report.kept and report.base_failed)


def test_host_that_fails_as_a_whole_is_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "x")] * 400 + [("bad", good)] + [("fine", good)] * 400 + [("tiny", "x"), ("tiny", good)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "source string, text string")))
    kept = {r.source: r["count"] for r in judged.filter(f"{quality.REPORT}.kept").groupBy("source").count().collect()}
    assert kept == {"fine": 400, "tiny": 1}


def test_hosts_are_judged_by_the_usual_rate(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(f"h{i % 9}", "x" if i % 90 < 9 else good) for i in range(1800)]  # one in ten fails everywhere
    rows += [("worse", good if i % 10 < 3 else "x") for i in range(200)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "source string, text string")))
    kept = {r.source: r["count"] for r in judged.filter(f"{quality.REPORT}.kept").groupBy("source").count().collect()}
    assert kept == {f"h{i}": 180 for i in range(9)}


def test_columns_named_like_helpers_are_carried(docs):
    names = ["_words", "_lines", "row", "report", "rejected", "digest", "known", "spans", "_present", "host", "a.b"]
    wide = docs.drop("n_words").withColumns({name: F.lit(name) for name in names})
    model = mixing.Domains(["one"], [0.0], [[1.0]])
    for result, added in ((quality.judge(quality.measure(wide)), quality.REPORT), (mixing.classify(wide, model), mixing.MIXTURE),
                          (secrets.attach(wide, secrets.scan_unseen(wide)), "secret_spans")):
        assert result.columns == [*wide.columns, added]
        assert {tuple(r) for r in result.select(*(f"`{name}`" for name in names)).collect()} == {tuple(names)}


def test_near_duplicates_equal_all_pairs(spark):
    generator = np.random.default_rng(5)
    centre = generator.integers(0, 2**63, 40)
    values = [int(c) ^ sum(1 << int(b) for b in generator.integers(0, 63, n)) for c in centre for n in range(5)]
    values += values[:9] + [0, 0, 1, 7]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long"), subtree=20).collect()}
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))


def test_secrets_are_scanned_once_and_masked(docs):
    ledger = secrets.scan_unseen(docs).cache()
    assert ledger.count() == len({t or "" for t in TEXTS} | {"no id"})
    assert secrets.scan_unseen(docs, ledger).count() == 0
    rows = {r.doc_id: r for r in secrets.attach(docs, ledger).select(
        "doc_id", secrets.listed(F.col("secret_spans")).alias("found"),
        secrets.redact(F.col("text"), F.col("secret_spans")).alias("text")).collect()}
    assert rows[10].found == "assign:24:41" and rows[11].found == "hex:2:42,access:43:67"
    assert rows[11].text == "x [secret] [secret] password: short" and rows[0].text is None
    ledger.unpersist()


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Made-up credentials, in another order than the kinds are listed in.
    text = f"{'0af9' * 10} AKIA{'A1' * 10} {'12ab' * 8} token = abcdef12"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secret_findings(spark, str(tmp_path)).collect()}
    assert rows == {1: (1, 1, 2), 2: (0, 0, 0)}


def test_licence_after_a_line_without_full_stop(docs):
    found = {r.doc_id: r.licences for r in licenses.recognise(docs).collect()}
    assert found.pop(12) == ["MIT"] and not any(found.values())


def test_licence_needs_its_sentences_in_order(spark):
    first, second = licenses.RULES[5][1] if len(licenses.RULES[5][1]) > 1 else licenses.RULES[4][1]
    rows = [(1, f"{first}\n\n{second}".replace(" of ", "\nof ")), (2, f"{second}\n\n{first}"), (3, first)]
    found = {r.doc_id: r.licences for r in licenses.recognise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: []}


def test_wrapped_licence_after_a_line_without_full_stop(spark):
    notice = "\n\n".join(textwrap.fill(line, 80) for line in dict(licenses.RULES)["ISC"])
    rows = [(1, f"Copyright (c) 2024 Ann Lee\n{notice}"), (2, f"Not so: {notice[11:]}")]  # made up for the test
    found = {r.doc_id: r.licences for r in licenses.recognise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["ISC"], 2: []}


def test_every_licence_is_told_from_the_others(spark):
    table = spark.createDataFrame([(i, "\n".join(f"{n}. {line}" for n, line in enumerate(lines, 1)))
                                   for i, (_, lines) in enumerate(licenses.RULES)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licenses.recognise(table).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(licenses.RULES)}
    assert {"BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "MPL-2.0", "EPL-2.0", "CC0-1.0",
            "Unlicense"} <= {name for name, _ in licenses.RULES}


def test_names_statements_and_titles_of_licences(spark):
    bsd = dict(licenses.RULES)["BSD-2-Clause"]
    named = textwrap.fill("Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote"
                          " products derived from this software without specific prior written permission.", 60)
    by = "\n".join(bsd).replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "Ann Lee and J. Doe")
    texts = {
        "\n".join([*bsd[:3], f"3. {named}", bsd[3]]): ["BSD-3-Clause"], by: ["BSD-2-Clause"],
        "Intro.\nThis project is licensed under the MIT License.": ["MIT"],
        "My small tool is released under the terms of the Apache License 2.0 - see the LICENSE file.": ["Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": ["GPL-2.0-only"],
        "   GNU GENERAL PUBLIC LICENSE\n     Version 3, 29 June 2007\n\n Copyright (C) 2007": ["GPL-3.0"],
        "The bridge is under the MIT campus.": [], "Neither the name of the rose nor the names of its readers matter.": [],
    }  # notices made up for the test
    found = {r.doc_id: r.licences for r in licenses.recognise(
        spark.createDataFrame(list(texts.items()), "doc_id string, licences array<string>")
        .selectExpr("doc_id", "doc_id as text")).collect()}
    assert found == texts


def test_word_encoder_equals_whole_text_encoding():
    encoder, whole = TextEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text in filter(None, TEXTS):
        expected = whole.encode(text, add_special_tokens=False)
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected.ids
        assert [tuple(s) for s in encoder.spans(text).tolist()] == expected.offsets


def _ids(text):
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2]


def test_packing_holds_every_token_once(docs):
    named = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.pack(named, TOKENIZER, window=64, open_windows=4).collect()
    texts, places = collections.defaultdict(dict), collections.defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        texts[r.doc_id][r.start] = ids
        places[r.sequence_id][r.offset] = r.length
    for doc, text in enumerate(TEXTS):
        assert sum((texts[doc][s] for s in sorted(texts[doc])), []) == _ids(text)
    sizes = [sum(p.values()) for p in places.values()]
    assert all(sum(p[o] for o in p if o < at) == at for p in places.values() for at in p)
    assert max(sizes) == 64 and sum(size < 64 for size in sizes) <= 1


def test_token_files_round_trip(spark, docs):
    folder = job_dir(spark, "test_token_files")
    token_files.write(docs, folder, TOKENIZER)
    rows = sorted(token_files.read(spark, folder).collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [doc for doc, _ in expected]
    at = 0
    for row, (_, text) in zip(rows, expected, strict=True):
        assert (row.start, zlib.crc32(row.ids)) == (at, zlib.crc32(np.array(_ids(text), "<u4").tobytes()))
        at += row.n_tokens


def test_tokens_across_a_boundary_go_to_the_larger_part():
    spans = np.array([[0, 4], [3, 6], [8, 9], [4, 12]])
    assert token_counts.owners(spans, np.array([[0, 5], [5, 7], [10, 12]])).tolist() == [0, 0, -1, 1]


def test_section_tokens_add_up(docs):
    rows = token_counts.section_tokens(docs, TOKENIZER).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    found = {r.doc_id: r.n for r in rows}
    assert found[7] == len(_ids(LONG)) - 1 and found[0] == 0


def test_mixing_reaches_the_shares_on_unseen_documents(spark):
    rows = [(i, " ".join([("cat", "dog")[i % 4 == 0]] * 3 + [f"w{i % 7}"] * 5)) for i in range(400)] + [(900, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, ("a", "b")[i % 4 == 0]) for i in range(200)], "doc_id long, domain string")
    mixed = mixing.classify(table, mixing.fit_domains(table, labels, ["a", "b"]))
    held_out = mixed.filter("doc_id >= 200 and doc_id < 400").select("doc_id", f"{mixing.MIXTURE}.domains").collect()
    assert all((r.domains[1] > 0.5) == (r.doc_id % 4 == 0) for r in held_out)
    rated = mixing.fit_rates(mixed, [0.5, 0.5]).select(f"{mixing.MIXTURE}.*").collect()
    words = [sum(r.n_words * r.domains[k] * r.rate for r in rated) for k in (0, 1)]
    assert abs(words[0] - words[1]) < 0.02 * sum(words)


def test_mixing_finds_rare_markers_with_marks_at_their_ends(spark):
    # Made up for the test: "a" has far more marker words than "b", whose only one is often followed by marks.
    rows = [(i, f"x{i} y{i} m{i % 100} m{(i + 1) % 100} m{(i + 2) % 100}", "a") for i in range(1000)]
    rows += [(1000 + i, f"x{i} y{i} rude" + "###$$$!!"[:i % 8], "b") for i in range(40)]
    rows += [(2000 + i, f"x{i} y{i} z{i}", "c") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit_domains(table, table.select("doc_id", "domain"), ["a", "b", "c"])
    assert set(model.words) >= {"rude", *(f"m{i}" for i in range(100))}
    unseen = spark.createDataFrame([(1, "you rude!?"), (2, "so m77#"), (3, "plain")], "doc_id long, text string")
    found = {r.doc_id: r.domains for r in mixing.classify(unseen, model).select("doc_id", f"{mixing.MIXTURE}.domains").collect()}
    assert [max(range(3), key=found[i].__getitem__) for i in (1, 2, 3)] == [1, 0, 2]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    groups = simhash.near_duplicate_groups(simhash.fingerprints(none))
    folder = job_dir(spark, "test_no_files")
    token_files.write(none, folder, TOKENIZER)
    labels = spark.createDataFrame([], "doc_id long, domain string")
    mixed = mixing.fit_rates(mixing.classify(none, mixing.fit_domains(none, labels, ["a"])), [1.0])
    for result in (groups, quality.judge(quality.measure(none)), secrets.attach(none, secrets.scan_unseen(none)),
                   licenses.recognise(none), packing.pack(none, TOKENIZER), token_files.read(spark, folder),
                   token_counts.section_tokens(none, TOKENIZER), mixed):
        assert result.count() == 0
