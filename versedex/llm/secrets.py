"""Finding credentials in texts through a ledger of scanned contents.

Every text is addressed by its SHA-256.  The ledger has one row for each
content and rules version that was ever scanned, with the spans found.  A run
scans only contents that the ledger lacks for the present rules, each once
however many documents share it, and joins the spans back to all documents.
Keep the ledger as a table and append what ``scan_unseen`` returns; texts that
come back, such as old versions of a file, then cost nothing.

Defined results: a null text counts as empty; documents with equal texts get
equal spans, repeated rows included; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versedex.llm.tables import carried

#: Kinds of secrets in the order in which spans at one place are listed: pattern,
#: the group that holds the secret, and the secret's least length.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 0, 0),
}
#: Cheaper patterns that every text with a secret of a kind matches.
_HINTS = {"access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}", "private_key": r"PRIVATE KEY-----"}
#: Change this whenever the rules change, so that known contents are scanned again.
VERSION = 1
_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def digest(text: str = "text") -> Column:
    """The address of a text's content."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def spans(text: Column) -> Column:
    """All secrets of a text by start and kind; positions count characters, ends are exclusive."""
    return F.sort_array(F.concat(*(_spans_of(text, kind, name) for kind, name in enumerate(RULES))))


def _spans_of(text: Column, kind: int, name: str) -> Column:
    """Spans of one kind, from the lengths of its matches and of the text between them."""
    pattern, group, least = RULES[name]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    none = F.array().cast(_SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(F.length(part["secret"]) >= least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(F.filter(parts, lambda part: part["match"].isNotNull()),
                        F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("found")), add,
                        lambda state: state["found"])
    return F.when(text.rlike(_HINTS.get(name, pattern)), found).otherwise(none)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ledger rows ``digest``, ``rules``, ``spans`` of all contents that ``ledger`` lacks.

    One document stands for each content, so that copies are never gathered."""
    named = docs.select(F.col(doc_id).alias("doc"), digest(text).alias("digest"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    unseen = named.groupBy("digest").agg(F.min("doc").alias("first"))
    if ledger is not None:
        unseen = unseen.join(ledger.filter(F.col("rules") == VERSION), "digest", "left_anti")
    unseen = unseen.withColumnRenamed("digest", "known").hint("shuffle_hash")
    blobs = named.join(unseen, (F.col("digest") == F.col("known")) & F.col("doc").eqNullSafe(F.col("first")),
                       "left_semi")
    scanned = blobs.select("digest", F.lit(VERSION).alias("rules"), spans(F.col("text")).alias("spans"))
    return scanned.dropDuplicates(["digest"])  # rows that repeat with their id


def attach(docs: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``secret_spans`` to all documents.

    Only contents with secrets are looked up, once each."""
    known = (ledger.filter((F.col("rules") == VERSION) & (F.size("spans") > 0))
             .dropDuplicates(["digest"]).select(F.col("digest").alias("known"), "spans"))
    rows = docs.select(carried(docs, "secret_spans"), digest(text).alias("digest"))
    return rows.join(known, F.col("digest") == F.col("known"), "left").select(
        "row.*", F.coalesce("spans", F.array().cast(_SPANS)).alias("secret_spans"))


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(found, start, cut, lambda state: F.concat(
        state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(found) > 0, clean).otherwise(text)


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
