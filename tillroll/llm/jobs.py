"""Corpus jobs over a folder of Parquet tables.

Each job reads ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels`` whole,
applies one operator with production parameters and returns its result as plain columns.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.staging import checkpoint_dir
from tillroll.llm import decontaminate, mixing, neighbours, repeats, secrets, sharding, simhash, tokens, toxicity, url_filter, warc

N_SHARDS = 24
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a local session without one gets a temporary folder."""
    if checkpoint_dir(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return checkpoint_dir(spark).rstrip("/")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, distance=4)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document overlaps with benchmark items, and a digest of their ids."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_severity(docs, read_table(spark, data_dir, "labels")))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives below the checkpoint folder and list their records as read back."""
    folder = warc.new_archive_folder(shared_folder(spark))
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated and dropped so that large sources are damped, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), copy_col="copy")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, places and a digest of the secrets in every document."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    spans = lambda kinds: F.array_join(
        F.transform(kinds, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "credential")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    )
    return sharding.shard_documents(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    done = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    return done.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("repeated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of one embedding in fifty."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to.

    :param tokenizer: tokenizer file; by default the byte-level one in the folder ``TOKENIZER_DIR``
    """
    vocabulary = tokens.read_vocabulary(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    done = tokens.encode_and_decode(docs, vocabulary)
    return done.select(
        "doc_id", (F.octet_length("tokens") / tokens.ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
