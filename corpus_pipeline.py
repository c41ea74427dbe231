"""From raw documents to token ids: quality, near duplicates, benchmark items, secrets, encoding.

Each stage takes what the one before it kept. Between stages the documents
are written to the cluster's shared folder and read again, so that a stage
can be rerun alone and a lost executor costs no more than its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import decontamination, quality, queries, secrets, simhash
from roadwatch.llm.texts import read_table
from roadwatch.sources.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates."""
    return simhash.keep_one_of_each(docs, queries.SIMHASH_WORDS, queries.SIMHASH_BITS)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets inside the texts and brings their length up to date."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with their count and digests of the ids and the decoded text."""
    return queries.bpe_digest(docs.select("doc_id", "lang", "source", "text"), ["doc_id", "lang", "source", "ids"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("secret scans", redact_secrets),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns what the last one makes of the kept documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
