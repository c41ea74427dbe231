"""The text operators over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import bpe, decontamination, packed_ids, personal_data, quality, quality_neighbours, secrets, sharding, simhash, token_counts, url_filter
from roadwatch.llm.texts import read_table, span_list
from roadwatch.session import work_dir
from roadwatch.sources.storage import stored

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
#: Documents with more tokens do not fit into one training sequence.
MAX_TOKENS = 4096

#: Documents with at least this quality score count as good.
GOOD_SCORE = 0.7

END_ID = 2
SHARDS = 16

SIMHASH_WORDS = 3
SIMHASH_BITS = 3

#: URL rules: hosts with their subdomains and the start of the path.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_digest(base: Column, added: Column, kinds: list[str]) -> dict[str, Column]:
    """Columns that sum up the spans: a count per kind and a digest of the base spans, and the list of all."""
    counts = {f"n_{kind}": F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long") for kind in kinds}
    return counts | {"base_sha256": F.sha2(span_list(base, kinds), 256), "spans": span_list(F.concat(base, added), kinds)}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    listed = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in URL_RULES])
    rules = spark.range(1).select(F.inline(listed))
    return url_filter.filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = stored(quality.measure(docs).withColumn("doc_id", F.col("row.doc_id")).drop("row"), "quality")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge(measured, quality.language_references(measured))
    return judged.select("doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    return found.select("doc_id", *[c.alias(n) for n, c in span_digest(F.col("base"), F.col("added"), personal_data.KINDS).items()])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = span_digest(F.col("secrets.base"), F.col("secrets.added"), secrets.KINDS)
    return found.select("doc_id", *[c.alias(n) for n, c in digest.items()])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(PIECE_MODEL), MAX_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_digest(docs, ["doc_id"])


def bpe_digest(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the documents once encoded, with n_tokens, ids_sha256 and decoded_sha256."""
    return bpe.encode_and_decode(docs, tokenizer_file(WORD_TOKENIZER)).select(
        *columns,
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item: doc_id, item_id and the share of the item's shingles in it."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of every document to packed files, and sums up each document as read back from them."""
    path = work_dir(spark, "packed-ids")
    packed_ids.write_ids(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return packed_ids.read_documents(spark, path).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document; the shards' row counts differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    voters = quality_neighbours.learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = quality_neighbours.score_quality(docs, voters)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
