"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as read back from
Parquet, and its decisions take effect: rejected documents go, copies go,
secrets are masked, and documents are drawn to the wanted mix before they are
packed.  ``tables`` is the folder with the documents and their labels.

Rows without a ``doc_id`` cannot be named in a group of copies and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versedex.llm import mixing, packing, quality, queries, secrets, simhash
from versedex.llm.tables import keep


def worth_keeping(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules and come from a trusted source."""
    judged = quality.judge(quality.measure(docs))
    return judged.filter(f"{quality.REPORT}.kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = simhash.near_duplicate_groups(simhash.fingerprints(docs))
    first = groups.filter("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials masked."""
    ledger = keep(secrets.scan_unseen(docs), "secrets")
    found = F.col("secret_spans")
    return (secrets.attach(docs, ledger).withColumn("text", secrets.redact(F.col("text"), found))
            .withColumn("n_chars", F.when(F.size(found) > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn so that each domain gets its share of the words."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rated = mixing.fit_rates(queries.mix_documents(docs, docs, labels), list(queries.MIX.values()))
    return mixing.draw(rated).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents, packed into sequences of 4,096 tokens."""
    return packing.pack(docs, queries.tokenizer())


STAGES = [
    ("quality rules", worth_keeping),
    ("near duplicates", one_of_each),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
