"""The text folder reader: direct children, names, zero-byte files, errors."""

import os
import tempfile

import pytest

from versedex.sources.text_folder import read_text_folder


def make_folder():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = os.path.join(base, "docs")
    os.makedirs(os.path.join(docs, "sub"))
    os.makedirs(os.path.join(docs, "k=v"))
    files = {
        "top.txt": b"hello world",
        "a b+c%.txt": b"spaced name",
        "bom.TXT": "﻿line\r\n".encode("utf-8"),
        "empty.txt": b"",
        ".hidden": b"x",
        "_notes.txt": b"y",
        "sub/n.txt": b"z",
        "k=v/n.txt": b"z",
    }
    for name, body in files.items():
        with open(os.path.join(docs, name), "wb") as fh:
            fh.write(body)
    return base, docs


def test_reads_direct_children_only(spark):
    base, docs = make_folder()
    rows = {r["doc_name"]: r for r in read_text_folder(spark, docs).collect()}
    assert set(rows) == {"top.txt", "a b+c%.txt", "bom.TXT", "empty.txt"}
    assert rows["a b+c%.txt"]["doc_path"] == os.path.join(docs, "a b+c%.txt")
    assert rows["bom.TXT"]["raw_text"] == "﻿line\r\n"
    assert rows["empty.txt"]["raw_text"] == ""


def test_errors(spark):
    base, docs = make_folder()
    with pytest.raises(FileNotFoundError):
        read_text_folder(spark, os.path.join(base, "missing"))
    with pytest.raises(NotADirectoryError):
        read_text_folder(spark, os.path.join(docs, "top.txt"))
    empty = os.path.join(base, "empty_dir")
    os.makedirs(os.path.join(empty, "only_sub"))
    with open(os.path.join(empty, "only_sub", "x.txt"), "w") as fh:
        fh.write("x")
    with pytest.raises(ValueError):
        read_text_folder(spark, empty)
