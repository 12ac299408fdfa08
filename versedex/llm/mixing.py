"""Sampling rates that bring a corpus to target shares of its domains.

Documents belong to domains softly.  A classifier fitted to a labelled table
gives each document a probability for every domain, and a document of n words
brings n times that probability to the domain's total.  ``fit_rates`` then
finds a nonnegative rate for each document, its expected number of copies, such
that the expected totals match the targets.

The rates start at one and follow the projected gradient of the squared misses.
A miss counts relative to the domain's size, and a step relative to the
document's.  With these weights a full step never overshoots, and each step
costs one sum over all documents and a few numbers at the driver.

Defined results: null and blank texts have no words and the domains' usual
shares; labels that are null or name no document are ignored; repeated rows
count each; an empty table gives an empty result.  Input columns are carried
along; one named ``mixture`` is replaced.
"""

from __future__ import annotations

import json
import math
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.llm.tables import carried, keep

MIXTURE = "mixture"
#: Labelled documents that the classifier is fitted to, at most about so many.
LABELLED = 20_000
#: How far a marker word's count lies above chance, in standard deviations.
LEAN = 3
#: Weight of a marker's absence.  Markers often come together, so each missing one says little.
ABSENT = 0.3
#: At white space, stops and commas.
_BETWEEN = r"[ \t-\r.,]+"
#: Marks that may stand at the ends of a word.
_MARKS = "!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~…–—«»„“”‚‘’¡¿"


@dataclass(frozen=True)
class Domains:
    """Marker words, and what each domain's log odds are without and with each of them."""

    words: list[str]
    base: list[float]
    gains: list[list[float]]


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _BETWEEN), "")


def _forms(words: Column) -> Column:
    """Each word as written, since marks are signs of clutter, and without the marks at its ends."""
    bare = F.transform(words, lambda word: F.btrim(word, F.lit(_MARKS)))
    return F.array_remove(F.array_distinct(F.concat(words, bare)), "")


def _passages(words: Column) -> Column:
    """The smallest two hashes of three words in a row, which near copies mostly share."""
    rows = F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))
    return F.slice(F.array_sort(F.array_distinct(rows)), 1, 2)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], doc_id: str = "doc_id",
                text: str = "text", domain: str = "domain") -> Domains:
    """A naive Bayes classifier on the presence of marker words.

    A word marks a domain when most documents that have it are of the domain,
    more than three times as many as chance would bring, and clearly more than
    by accident.
    All such words count, so that a language with few documents has its own.
    Everyday words, which many domains share, would only add up to false
    certainty, and so would words of a text with many copies: those are judged
    by one of the copies."""
    labels = labels.filter(F.col(domain).isin(domains) & F.col(doc_id).isNotNull()).select(doc_id, domain)
    part = min(1.0, LABELLED / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < part * 1_000_000)
    labelled = keep(
        docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).select(domain, _words(text).alias("words"))
        .select(domain, _forms(F.col("words")).alias("words"), _passages(F.col("words")).alias("passages"))
        .groupBy(domain, "passages").agg(F.min("words").alias("words"), F.count("*").alias("copies")), "labelled")
    sizes = {r[domain]: r["n"] for r in labelled.groupBy(domain).agg(F.sum("copies").alias("n")).collect()}
    sizes, n = [sizes.get(d, 0) for d in domains], max(1, sum(sizes.values()))
    names = [f"n{k}" for k in range(len(domains))]
    counts = keep(labelled.select(domain, F.explode("words").alias("word")).groupBy("word").agg(
        *(F.count_if(F.col(domain) == d).alias(name) for name, d in zip(names, domains, strict=True)))
        .filter(sum(map(F.col, names)) >= 5), "words")
    markers = {}
    total = sum(map(F.col, names))
    for name, size in zip(names, sizes, strict=True):
        chance = total * size / n
        lean = (F.col(name) - chance) / F.sqrt(chance + 1)
        for row in counts.filter((lean > LEAN) & (F.col(name) > F.greatest(3 * chance, 0.8 * total))).orderBy("word").collect():
            markers[row["word"]] = [row[c] for c in names]
    rates = [[min(0.99, (seen[k] + 3 * sum(seen) / n + 1) / (size + 1)) for seen in markers.values()]
             for k, size in enumerate(sizes)]
    return Domains(
        list(markers), [math.log((size + 1) / n) + ABSENT * sum(math.log(1 - p) for p in row)
                        for size, row in zip(sizes, rates, strict=True)],
        [[math.log(p) - ABSENT * math.log(1 - p) for p in row] for row in rates])


def _constant(values: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), kind)


def _present(model: Domains, forms: Column) -> Column:
    """Places in the model of the markers among some words."""
    # Short lists by checksum, so that the time for a word does not grow with the number of markers.
    lists: list[list[int]] = [[] for _ in range(2 * len(model.words) + 1)]
    for at, word in enumerate(model.words):
        lists[zlib.crc32(word.encode()) % len(lists)].append(at)
    places = _constant(lists, "array<array<int>>")
    known = _constant([[model.words[at] for at in places] for places in lists], "array<array<string>>")

    def short(word: Column) -> Column:
        return (F.crc32(word) % len(lists)).cast("int")

    return F.transform(
        F.filter(forms, lambda word: F.array_contains(F.get(known, short(word)), word)),
        lambda word: F.get(F.get(places, short(word)), (F.array_position(F.get(known, short(word)), word) - 1).cast("int")))


def classify(docs: DataFrame, model: Domains, text: str = "text") -> DataFrame:
    """Add the struct ``mixture``: ``n_words`` and the probabilities of the domains."""

    def score(base: float, gains: list[float]) -> Column:
        gain = _constant(gains, "array<double>")
        return F.aggregate("_present", F.lit(base), lambda sum_, at: sum_ + F.get(gain, at))

    scored = (docs.select(carried(docs, MIXTURE), _words(text).alias("_words"))
              .select("row", F.size("_words").cast("long").alias("_n_words"),
                      _present(model, _forms(F.col("_words"))).alias("_present"))
              .withColumn("_scores", F.array(*map(score, model.base, model.gains)))
              .withColumn("_top", F.array_max("_scores"))
              .withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.col("_top"))))
              .withColumn("_sum", F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)))
    return scored.select("row.*", F.struct(
        F.col("_n_words").alias("n_words"),
        F.transform("_odds", lambda odds: odds / F.col("_sum")).alias("domains")).alias(MIXTURE))


def fit_rates(mixed: DataFrame, shares: list[float], total: float | None = None,
              most: float = 4.0, tolerance: float = 0.005, max_steps: int = 40) -> DataFrame:
    """Add ``rate`` to the struct ``mixture``.

    ``shares`` are the target parts of the domains, in the order of the
    probabilities; ``total`` is the number of words wanted, by default what the
    domains with a target hold.  No document is taken more than ``most`` times,
    even if a target is then missed.  Steps end when they no longer
    change any miss by ``tolerance`` of the domain's size; hard targets may leave
    a miss, since domains overlap."""
    mixed = keep(mixed, "mixture")
    part = F.col(f"{MIXTURE}.domains")

    def rate(steps: list[list[float]]) -> Column:
        """The rate of a document after some steps, each given by the domains' misses."""
        if not steps:
            return F.lit(1.0)
        taken = F.array(*(F.array(*map(F.lit, misses)) for misses in steps))
        return F.aggregate(taken, F.lit(1.0), lambda now, misses: F.least(F.lit(most), F.greatest(
            F.lit(0.0), now - sum(F.get(misses, F.lit(k)) * F.get(part, F.lit(k)) for k in range(len(shares))))))

    def totals(steps: list[list[float]]) -> list[float]:
        words = F.col(f"{MIXTURE}.n_words") * rate(steps)
        row = mixed.agg(*(F.sum(words * F.get(part, F.lit(k))) for k in range(len(shares)))).first()
        return [x or 0.0 for x in row]

    steps: list[list[float]] = []
    before = [math.inf] * len(shares)
    sizes = present = totals(steps)
    total = total or sum(size for size, share in zip(sizes, shares, strict=True) if share)
    while len(steps) < max_steps:
        misses = [(now - total * share / sum(shares)) / size if size else 0.0
                  for now, share, size in zip(present, shares, sizes, strict=True)]
        if max(abs(miss - last) for miss, last in zip(misses, before, strict=True)) < tolerance:
            break
        before = misses
        steps.append(misses)
        present = totals(steps)
    return mixed.withColumn(MIXTURE, F.col(MIXTURE).withField("rate", rate(steps)))


def draw(mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Each document as often as its rate says; the fraction decides by a hash of the id."""
    rate = F.col(f"{MIXTURE}.rate")
    chance = F.pmod(F.xxhash64(F.col(doc_id), F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    copies = (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")
    return mixed.select(carried(mixed, MIXTURE), F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
