"""The text analyzer as Column expressions.

Cleaning runs in four steps, each on the output of the one before:

1. ``strip_contractions`` deletes contractions and possessives, stem included.
2. ``strip_punctuation`` deletes the 32 ASCII punctuation characters.
3. ``tokenize`` lower-cases and splits on runs of ASCII whitespace.
4. ``remove_stop_words`` drops stop words, ignoring case, keeping order and repeats.

All of it is native Spark SQL (regexp_replace, lower, split, filter), so it
stays inside whole-stage code generation; there is no Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from versedex.functions.stopwords import default_stop_words

# Contraction and possessive patterns, applied one after another in this order,
# each case-insensitive.  Java's \w is ASCII-only, so only [A-Za-z0-9_] stems
# and only the ASCII apostrophe take part.
CONTRACTION_PATTERNS: tuple[str, ...] = (
    r"(?i)\w+'ll",
    r"(?i)\w+'re",
    r"(?i)\w+'ve",
    r"(?i)\w+'s",
    r"(?i)i'm",
    r"(?i)\w+'t",
)

# POSIX \p{Punct} in Java regex is exactly the 32 ASCII punctuation characters.
PUNCTUATION_PATTERN = r"\p{Punct}"

# ASCII whitespace as Java's \s defines it: space, tab, LF, VT, FF, CR.
# A no-break space is deliberately not part of it.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_contractions(text: Column | str, patterns: Sequence[str] | None = None) -> Column:
    """Delete every match of each pattern, pass by pass, in order.

    With the default patterns every match needs an ASCII apostrophe, so texts
    without one skip all six regex passes; caller-supplied patterns always run.
    """
    text = _col(text)
    default = patterns is None
    out = text
    for pattern in CONTRACTION_PATTERNS if default else patterns:
        out = F.regexp_replace(out, pattern, "")
    if default:
        out = F.when(F.instr(text, "'") > 0, out).otherwise(text)
    return out


def strip_punctuation(text: Column | str) -> Column:
    """Delete ASCII punctuation without leaving a space behind."""
    return F.regexp_replace(_col(text), PUNCTUATION_PATTERN, "")


def tokenize(text: Column | str) -> Column:
    """Lower-case and split on ASCII whitespace runs, dropping empty pieces.

    Null text gives an empty array, so a missing text behaves as an empty one.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.array_remove(F.split(lowered, WHITESPACE_RUN), "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """Remove stop words from an array of tokens, ignoring case.

    Order, repeats, empty strings and null elements stay.  The list becomes a
    hash-set ``IN`` inside the lambda, so each element costs one lookup.
    """
    words = [w.lower() for w in (default_stop_words() if stop_words is None else stop_words)]
    return F.filter(_col(tokens), lambda t: t.isNull() | ~F.lower(t).isin(words))


def remove_stop_words_by_language(tokens: Column | str, language: Column | str,
                                  stop_lists: Mapping[str, Iterable[str]]) -> Column:
    """Remove each row's stop words in its own language.  A language without a
    list of its own, or none at all, uses the default list."""
    kept = remove_stop_words(tokens)
    for name, words in stop_lists.items():
        kept = F.when(_col(language) == name, remove_stop_words(tokens, words)).otherwise(kept)
    return kept
