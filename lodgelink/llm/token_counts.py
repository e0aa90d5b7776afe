"""Token counts of whole texts without building their token ids.

A byte-level BPE tokenizer encodes each pre-token on its own, so a text's count
is the sum over its pre-tokens. Every distinct pre-token of all texts is tokenized
once, and a table keeps its number of tokens. Texts are then read as pre-token
frequencies, which are joined to that table and summed.

Few pre-tokens make up most of every text. The ``COMMON`` most frequent ones go to
all tasks, which add them up as they read a text; only the frequencies of the rest
are shuffled. So a word that every document holds is no single task's work.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.llm.byte_bpe import SPLIT_PATTERN
from lodgelink.llm.text_columns import other_columns_aside, row_slices, with_text_columns
from lodgelink.session import materialize

#: Pre-tokens whose counts are sent to all tasks, of at most ``COMMON_CHARS`` characters each.
COMMON = 200_000
COMMON_CHARS = 40
#: Distinct pre-tokens that a task holds before it passes on their frequencies.
HELD = 500_000


def splitter(special: list[str]) -> Callable[[str | None], tuple[list[str], int]]:
    """Splits a text into its pre-tokens and the number of special tokens between them."""
    find = regex.compile(SPLIT_PATTERN).findall
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)").split

    def split(text: str | None) -> tuple[list[str], int]:
        parts = cut(text or "")
        return (find(parts[0]) if len(parts) == 1 else [piece for part in parts for piece in find(part)]), len(parts) - 1

    return split


def piece_lengths(documents: DataFrame, tokenizer_json: str, special: list[str]) -> DataFrame:
    """(piece, uses, tokens) for every distinct pre-token of all texts."""

    def collect_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, uses = splitter(special), Counter()

        def held():
            return pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["piece", "uses"])

        for batch in batches:
            for part in row_slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    uses.update(split(text)[0])
                if len(uses) > HELD:
                    yield held()
                    uses.clear()
        yield held()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, found), pa.int64())], ["piece", "uses", "tokens"])

    pieces = documents.select("text").mapInArrow(collect_pieces, "piece string, uses long")
    return pieces.groupBy("piece").agg(F.sum("uses").alias("uses")).mapInArrow(tokenize, "piece string, uses long, tokens long")


@other_columns_aside("text")
def count_tokens(documents: DataFrame, tokenizer_json: str, keep_text: bool = True) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole ``text``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file with a byte-level
    BPE model and its usual split pattern. Its special tokens count as one token
    each where their strings occur in a text; none are added. A null or empty
    text has no tokens, and a very long one is read whole. Every row is kept, equal
    ones too; columns of these names are replaced. The columns to return are written
    once to the session's shared folder.
    """
    special = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
    lengths = materialize(piece_lengths(documents, tokenizer_json, special), "piece-lengths")
    top = lengths.where(F.length("piece") <= COMMON_CHARS).orderBy(F.desc("uses"), "piece").limit(COMMON)
    found = top.select("piece", "tokens").toArrow()  # at most COMMON rows
    common = documents.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in found.columns), strict=True)))

    def make():
        split, known = splitter(special), common.value.get

        def read(texts: pa.Array) -> list:
            sums, others = [], []
            for text in texts.to_pylist():
                pieces, total = split(text)
                rest = []
                for piece in pieces:
                    tokens = known(piece)
                    if tokens is None:
                        rest.append(piece)
                    else:
                        total += tokens
                sums.append(total)
                others.append(list(Counter(rest).items()))
            return [sums, others]

        return read

    sized = documents.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    fields = [("_common", T.LongType()), ("_others", T.MapType(T.StringType(), T.LongType()))]
    parts = materialize(with_text_columns(sized, fields, make, keep_column=keep_text), "piece-frequencies")
    others = parts.select("_row", F.explode("_others").alias("piece", "times")).join(lengths, "piece")
    sums = others.groupBy("_row").agg(F.sum(F.col("times") * F.col("tokens")).alias("_rest"))
    counted = parts.drop("_others").join(sums, "_row", "left")
    return counted.withColumn("n_tokens", F.col("_common") + F.coalesce("_rest", F.lit(0))).drop("_row", "_common", "_rest")
