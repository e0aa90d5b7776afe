"""The operators applied to the tables of one folder, with production settings.

Every job takes (spark, folder) and reads the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.llm import byte_bpe, line_dedup, ngram_join, secret_scan, sharding, source_divergence
from lodgelink.llm import source_mixing, token_counts, toxicity, vector_search


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows by cosine for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def scan_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as kind:start:end."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_documents(documents, keep_text=False)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents over 24 shards of equal row counts; the law column names that guarantee."""
    placed = sharding.document_shards(read_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that an earlier document holds, as line counts and a digest of the kept text."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's block and the block's slot in a mix that raises small sources."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mixing.mix_sources(documents).select("doc_id", "source", "block", "mix_slot")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never sees a fifth of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_texts(documents, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks, keep_text=False), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer, keep_text=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def audit_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set each one apart."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents")).select(
        "lang", "source", "part", "item", "value", "rank"
    )
