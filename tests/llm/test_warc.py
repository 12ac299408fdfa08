"""Web archives: round trips, revisits, and the format as other readers see it."""

import gzip
import hashlib
import os

import pytest

from versedex.llm import warc
from versedex.session import job_dir

SCHEMA = "page_id long, url string, html string, archive string, first int"  # two columns are named like inner ones
LONG = "<p>" + "same payload " * 20
PAGES = [
    (7, "http://a.example/7", LONG), (3, "http://a.example/ü?q=a b\r\nX: y", LONG), (9, None, LONG), (None, "http://a.example/", LONG),
    (4, "u", "é" * 50), (5, "u", "é" * 50), (1, "u", "short"), (2, "u", "short"), (6, "u", None), (8, "u", ""),
    (10, "u", "x\r\n\r\n" * 40_000), (11, "u", "repeated row " * 10), (11, "u", "repeated row " * 10),
]


def archived(spark, pages):
    source, target = job_dir(spark, "captured"), job_dir(spark, "archives")
    warc.write(spark.createDataFrame([(*p, "a", 1) for p in pages], SCHEMA).repartition(3), source)
    index = warc.deduplicate(spark, source, target)
    return index, warc.read(spark, target), target


@pytest.mark.parametrize("frequent", [warc.FREQUENT, 1.0])
def test_payloads_are_kept_once(spark, monkeypatch, frequent):
    monkeypatch.setattr(warc, "FREQUENT", frequent)
    _, records, _ = archived(spark, PAGES)
    got = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records.collect()), key=repr)
    kept, want = {}, []
    for page, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0])):
        payload, name = (html or "").encode(), None if page is None else str(page)
        again = len(payload) >= 100 and payload in kept
        want.append((name, "revisit" if again else "response", kept[payload] if again else None, len(payload),
                     hashlib.sha256(payload).hexdigest()))
        kept.setdefault(payload, name)
    assert got == sorted(want, key=repr)
    responses = {r.record_id: bytes(r.payload).decode() for r in records.collect() if r.record_type == "response"}
    assert responses == {str(p): h or "" for p, _, h in PAGES if str(p) in responses} and len(responses) == 8


def test_records_follow_the_format(spark):
    index, _, folder = archived(spark, PAGES)
    lines = index.collect()
    for line in lines:
        with open(os.path.join(folder, line["archive"]), "rb") as file:
            file.seek(line["at"])
            record = gzip.decompress(file.read(line["size"]))  # each record is a gzip member of its own
        head, block = record.split(b"\r\n\r\n", 1)
        fields = dict(f.split(": ", 1) for f in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert int(fields["Content-Length"]) == len(block) - 4 and "X" not in fields
        assert ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
    assert len(lines) == len(PAGES)


def test_an_empty_table_gives_no_records(spark):
    _, records, _ = archived(spark, [])
    assert records.count() == 0
