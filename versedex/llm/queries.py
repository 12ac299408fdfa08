"""Jobs over the tables of a folder, each returning one row per item it covers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versedex.llm import (
    alignment,
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
    warc,
    wrappers,
)
from versedex.llm.tables import keep
from versedex.session import job_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether it is worth keeping."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = quality.judge(quality.measure(docs).drop("text"))
    return judged.select("doc_id", f"{quality.REPORT}.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the group of near copies it belongs to."""
    prints = simhash.fingerprints(_table(spark, folder, "documents"))
    return simhash.near_duplicate_groups(prints).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back from them."""
    target = job_dir(spark, "token_files")
    token_files.write(_table(spark, folder, "documents"), target, tokenizer())
    return token_files.read(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """How many of a document's tokens each of its lines takes."""
    return token_counts.section_tokens(_table(spark, folder, "documents"), tokenizer())


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ledger = keep(secrets.scan_unseen(docs), "secrets")
    found = F.col("secret_spans")
    base = F.filter(found, lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(("assign", "access", "hex"))]
    return secrets.attach(docs, ledger).select(
        "doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(found).alias("spans"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.recognise(_table(spark, folder, "documents"))


#: Domains told apart by the labels, and the share of words wanted from each.
MIX = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def mix_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with the rates that bring the corpus to the shares in ``MIX``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    model = mixing.fit_domains(labelled, labels.withColumn("domain", domain), list(MIX))
    return mixing.classify(docs, model)


def sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be drawn, and what it brings to each domain."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    mixed = mix_documents(docs, docs, _table(spark, folder, "labels")).drop("text")
    rates = mixing.fit_rates(mixed, list(MIX.values()))
    return rates.select("doc_id", f"{mixing.MIXTURE}.n_words", *(
        F.get(f"{mixing.MIXTURE}.domains", F.lit(k)).alias(name) for k, name in enumerate(MIX)), f"{mixing.MIXTURE}.rate")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest others of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = wrappers.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens under one tokenizer match those under another."""
    matched = alignment.token_correspondence(
        _table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    return matched.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page, each payload once, and list the records as read back."""
    pages = _table(spark, folder, "pages")
    captured, target = job_dir(spark, "captured"), job_dir(spark, "archives")
    warc.write(pages, captured)
    warc.deduplicate(spark, captured, target)
    kind = pages.schema["page_id"].dataType
    return warc.read(spark, target).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
