"""Token ids and character spans of whole texts, encoded word by word.

Some tokenizers drop white space and never join characters across it.  For
those, a text's ids are the ids of its words in order, and each distinct word
needs to be encoded only once.  ``TextEncoder`` keeps recent words in a bounded
memory.  With any other tokenizer it encodes each text in one call.
"""

from __future__ import annotations

import json
import sys
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: Words remembered at once, each as whole words and as their parts.
MEMORY = 800_000
#: Characters that normalization only lower-cases: printable ASCII and the letters of Latin-1.
_PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
#: Marks that end a word as one part of their own.
_MARKS = ",.;:!?"
_SPAN = np.dtype("<u4")


class _Memo(dict):
    """Remembers the results of a function and forgets all when full."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MEMORY:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class TextEncoder:
    """Encodes texts with the tokenizer stored at ``path``, without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        layout = json.loads(self._tokenizer.to_str())
        self._split, self._suffix = _word_pattern(layout), layout["model"].get("end_of_word_suffix") or ""
        self._added = [t["content"] for t in layout["added_tokens"]]
        # How the byte-level step writes each plain character.
        alone = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: alone.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256)
                         if _PLAIN.fullmatch(chr(c))}
        self._ids, self._part_ids = _Memo(self._word_ids), _Memo(self._encode_part)
        self._spans, self._part_sizes = _Memo(self._word_spans), _Memo(self._measure_part)

    def ids(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if self._split is None:
            return _packed(self._tokenizer.encode(text or "", add_special_tokens=False).ids)
        return b"".join(map(self._ids.__getitem__, _words(text or "")))

    def spans(self, text: str | None) -> np.ndarray:
        """First character and end (exclusive) of every token, one row per token."""
        if self._split is None:
            spans = self._tokenizer.encode(text or "", add_special_tokens=False).offsets
            return np.array(spans, np.int64).reshape(-1, 2)
        words = _words(text or "")
        found = list(map(self._spans.__getitem__, words))
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        counts = np.fromiter(map(len, found), np.int64, len(found)) // (2 * _SPAN.itemsize)
        starts = np.repeat(np.cumsum(lengths) - lengths, counts)
        return np.frombuffer(b"".join(found), _SPAN).reshape(-1, 2) + starts[:, None]

    def _parts(self, word: str) -> list[str] | None:
        """The lower-cased parts that are encoded on their own; None if the word needs every step."""
        if not (word.isascii() and word.isprintable() or _PLAIN.fullmatch(word)):
            return None
        stem = word.rstrip(_MARKS)
        if stem.isalpha():  # most words
            return [stem.lower(), word[len(stem):]] if len(stem) < len(word) else [word.lower()]
        if any(t in word for t in self._added):
            return None
        return self._split.findall(word.lower())

    def _tokens(self, part: str) -> list:
        """Tokens of one part of a lower-cased word."""
        return self._model.tokenize(part if part.isascii() else part.translate(self._letters))

    def _encode_part(self, part: str) -> bytes:
        return _packed([t.id for t in self._tokens(part)])

    def _measure_part(self, part: str) -> bytes:
        """How many bytes each token of a part covers, packed like ids."""
        return _packed([len(t.value.removesuffix(self._suffix)) for t in self._tokens(part)])

    def _word_ids(self, word: str) -> bytes:
        if not word:
            return b""
        parts = self._parts(word)
        if parts is None:
            return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        return b"".join([self._part_ids[part] for part in parts])

    def _word_spans(self, word: str) -> bytes:
        if not word:
            return b""
        parts = self._parts(word)
        if parts is None:
            return _packed(chain(*self._tokenizer.encode(word, add_special_tokens=False).offsets))
        sizes = b"".join([self._part_sizes[part] for part in parts])
        ends = np.cumsum(np.frombuffer(sizes, _SPAN)).tolist()
        starts = [0, *ends[:-1]]
        if not word.isascii():  # from bytes to the characters they belong to
            owner = [i for i, c in enumerate(word) for _ in c.encode()]
            starts, ends = [owner[b] for b in starts], [owner[b - 1] + 1 for b in ends]
        return _packed(chain(*zip(starts, ends, strict=True)))


def _packed(values) -> bytes:
    packed = array("I", values)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _words(text: str) -> list[str]:
    """Split at every space, tab and line end, so that positions can be counted back."""
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def _word_pattern(layout: dict) -> regex.Pattern | None:
    """The pattern of word parts, if the tokenizer only lower-cases and drops white space."""
    steps = (layout.get("normalizer") or {}).get("normalizers") or []
    parts = (layout.get("pre_tokenizer") or {}).get("pretokenizers") or []
    if ([s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or layout.get("post_processor")
            or (steps[1]["pattern"], steps[1]["content"]) != ({"Regex": r"\s+"}, " ")
            or [p["type"] for p in parts] != ["Split", "ByteLevel"]
            or (parts[0]["behavior"], parts[0]["invert"]) != ("Removed", True)
            or parts[1]["add_prefix_space"] or parts[1]["use_regex"]):
        return None
    return regex.compile(parts[0]["pattern"]["Regex"])


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for all batches that a worker process handles."""
    return TextEncoder(path)
