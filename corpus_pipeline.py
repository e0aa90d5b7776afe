"""Prepares a table of documents for training, stage by stage.

Toxic documents go first, then lines that earlier documents repeat, then all but
one document of each group of near copies; what remains is interleaved by source
and encoded. Every stage's result is written as Parquet and read again, so a lost
executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.llm import byte_bpe, line_dedup, ngram_join, source_mixing, toxicity
from lodgelink.llm.queries import read_table, tokenizer_file
from lodgelink.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the folder's ``labels`` scores below 0.5."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; ``n_chars`` follows the new text."""
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked as near copies only the one with the smallest id.

    Rows are told apart by a key of their own: ids may repeat, and a row without
    an id is kept only where no row of its group has one.
    """
    keyed = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    groups = ngram_join.similar_groups(keyed.select(key.alias("doc_id"), "text"))
    others = groups.where("component_id.row != doc_id.row").select(F.col("doc_id.row").alias("_row"))
    return keyed.join(others, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in an order in which every stretch has the target mix of sources.

    ``mix_slot`` states that order, since Spark may read the written files in another one.
    """
    kept = [c for c in docs.columns if c.lower() != "mix_slot"]
    return source_mixing.in_mixed_order(source_mixing.mix_sources(docs)).select(*kept, "mix_slot")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document; sorted by ``mix_slot`` they follow the mix."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_texts(docs.select("doc_id", "source", "mix_slot", "text"), ranks, keep_text=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents in ``folder`` that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
