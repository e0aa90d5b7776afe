"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its character n-grams, a passage the
average of its words, and a linear softmax tells toxic passages from others;
embeddings and softmax are trained together. Unseen misspellings and endings
share most n-grams with known words and so land near them. A text scores as its
most toxic passage, so one insult counts in a long text as in a short one; in
training, each text stands for the passage that scores highest so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.llm.text_columns import with_text_columns
from lodgelink.llm.word_hashes import FOLDED_VALUES, hash_spans, text_slices, words

BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAM_BYTES = (3, 4, 5, 6)
PASSAGE_WORDS = 12
ROUNDS = 24
#: Texts in a training step at most; a small sample is trained in as many, smaller steps.
BATCH = 256
STEPS = 40
#: Labelled texts are read in slices of about this many bytes; the subwords of a slice take many times its size.
SAMPLE_SLICE_BYTES = 500_000


def subwords(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte n-grams of every word, edges marked, and where each word's begin."""
    size = end - start + 2
    at = np.cumsum(size) - size
    marked = np.full(int(size.sum()), 32, np.uint8)
    inside = np.ones(len(marked), bool)
    inside[at] = inside[at + size - 1] = False
    marked[inside] = data[np.repeat(start - at - 1, size)[inside] + np.flatnonzero(inside)]
    last = np.repeat(at + size, size)
    place = np.arange(len(marked))
    found, owner = [], []
    for n in NGRAM_BYTES:
        first = place[place + n <= last]
        found.append((hash_spans(marked, first, first + n, FOLDED_VALUES) % np.uint64(BUCKETS)).astype(np.int32))
        owner.append(np.searchsorted(at, first, "right") - 1)
    short = np.flatnonzero(size < NGRAM_BYTES[0] + 1)
    found.append((hash_spans(marked, at[short], at[short] + size[short], FOLDED_VALUES) % np.uint64(BUCKETS)).astype(np.int32))
    owner.append(short)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(size) + 1))


def word_table(data: np.ndarray, spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number among the distinct words, and the subwords of those."""
    _, first, number = np.unique(spans.hashes, return_index=True, return_inverse=True)
    buckets, bounds = subwords(data, spans.start[first], spans.end[first])
    return number, buckets, bounds


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``size`` steps, for every pair."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def sample_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_table`` over all slices of a column, and where each text's words begin.

    Words are numbered as they first appear, so that each word's subwords are found and held once.
    """
    every, per_text, buckets, sizes = [], [], [], []
    known, numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    for texts in text_slices(column, SAMPLE_SLICE_BYTES):
        spans = words(texts)
        distinct, first, own = np.unique(spans.hashes, return_index=True, return_inverse=True)
        new = np.isin(distinct, known, invert=True)
        found, bounds = subwords(texts.data, spans.start[first[new]], spans.end[first[new]])
        known = np.concatenate([known, distinct[new]])
        order = np.argsort(known, kind="stable")
        known = known[order]
        numbers = np.concatenate([numbers, np.arange(len(numbers), len(known), dtype=np.int32)])[order]
        every.append(numbers[np.searchsorted(known, distinct)][own])
        per_text.append(np.bincount(spans.text, minlength=len(texts)))
        buckets.append(found)
        sizes.append(np.diff(bounds))
    bounds = np.append(0, np.cumsum(np.concatenate(sizes)))
    return np.concatenate(every), np.concatenate(buckets), bounds, np.append(0, np.cumsum(np.concatenate(per_text)))


def averages(weights: np.ndarray, buckets: np.ndarray, bounds: np.ndarray, step: int = 50_000) -> np.ndarray:
    """Mean weight of the buckets between successive bounds, ``step`` means at a time; no part is empty."""
    means = [np.zeros(0)]
    for row in range(0, len(bounds) - 1, step):
        part = bounds[row : row + step + 1]
        means.append(np.add.reduceat(weights[buckets[part[0] : part[-1]]], part[:-1] - part[0]) / np.diff(part))
    return np.concatenate(means)


def best_passages(scores: np.ndarray, text_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the first word and the mean score of its highest passage (-1 and 0 for no words)."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    first, mean = np.full(len(text_bounds) - 1, -1), np.zeros(len(text_bounds) - 1)
    for text, (a, b) in enumerate(zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist(), strict=True)):
        if a < b:
            width = min(PASSAGE_WORDS, b - a)
            passages = sums[a + width : b + 1] - sums[a : b + 1 - width]
            best = int(passages.argmax())
            first[text], mean[text] = a + best, passages[best] / width
    return first, mean


def train(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> np.ndarray:
    """Each subword bucket's logit (embedding times softmax), and last the bias."""
    random = np.random.default_rng(seed)
    number, buckets, bounds, text_bounds = sample_words(texts)
    if not len(number):
        return np.zeros(BUCKETS + 1)
    filled = np.flatnonzero(np.diff(text_bounds))
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = random.normal(0, 0.1, DIMENSIONS).astype(np.float32), 0.0
    speed = np.full(BUCKETS, 1e-6, np.float32)
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    for turn in range(ROUNDS):
        if turn < ROUNDS // 4:  # nothing is known yet: any passage
            room = np.maximum(np.diff(text_bounds) - PASSAGE_WORDS, 0) + 1
            first = text_bounds[:-1] + (random.random(len(room)) * room).astype(np.int64)
        else:
            first, _ = best_passages(averages(embeddings @ softmax, buckets, bounds)[number], text_bounds)
        for batch in np.array_split(random.permutation(filled), max(-(-len(filled) // BATCH), min(len(filled), STEPS))):
            width = np.minimum(PASSAGE_WORDS, text_bounds[batch + 1] - first[batch])
            member = np.repeat(np.arange(len(batch)), width)
            word = number[ranges(first[batch], width)]
            n = bounds[word + 1] - bounds[word]
            feature = buckets[ranges(bounds[word], n)]
            share = np.repeat(1 / (n * width[member]), n).astype(np.float32)
            owner = np.repeat(member, n)
            hidden = np.stack([np.bincount(owner, share * embeddings[feature, d], len(batch)) for d in range(DIMENSIONS)], 1)
            error = (1 / (1 + np.exp(-(hidden @ softmax + bias))) - labels[batch]) * weight[batch]
            slope = (error[owner] * share).astype(np.float32)
            np.add.at(speed, feature, slope**2)
            step = 0.3 * slope / np.sqrt(speed[feature])
            change = softmax.copy()
            softmax -= 0.02 * (error @ hidden).astype(np.float32)
            bias -= 0.02 * float(error.mean())
            for d in range(DIMENSIONS):
                np.subtract.at(embeddings[:, d], feature, step * change[d])
    return np.append(embeddings @ softmax, bias)


def unlearnt() -> np.ndarray:
    """The model that finds nothing toxic."""
    model = np.zeros(BUCKETS + 1, np.float32)
    model[-1] = -3
    return model


def fit(documents: DataFrame, labels: DataFrame, sample: int = 12_000) -> np.ndarray:
    """A model learnt from ``labels`` (doc_id, toxic 0 or 1) of ``documents``.

    At most ``sample`` labelled documents are used, picked by the hash of their
    id; they are read into one task. Rows without id, label or text are left out.
    Where none is left, the model takes every text for harmless.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    picked = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")

    def learn(batches):
        parts = [batch for batch in batches if len(batch)]
        model = unlearnt()
        if parts:
            table = pa.Table.from_batches(parts).sort_by("doc_id").combine_chunks()
            model = train(table.column("text").cast(pa.large_binary()).combine_chunks(), table.column("toxic").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.astype(np.float32).tobytes()], pa.binary())], ["model"])

    rows = texts.repartition(1).mapInArrow(learn, "model binary").collect()
    return np.frombuffer(rows[0]["model"], np.float32) if rows else unlearnt()


def score_texts(documents: DataFrame, model: np.ndarray, keep_text: bool = True) -> DataFrame:
    """``documents`` with ``toxicity`` from 0 to 1: the score of the most toxic passage of each whole ``text``.

    A null text or one without words scores what the model gives to no evidence.
    Every row is kept; a column already named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, bias = shared.value[:-1], float(shared.value[-1])

        def score(column: pa.Array) -> list:
            scores = []
            for texts in text_slices(column):
                spans = words(texts)
                number, buckets, bounds = word_table(texts.data, spans)
                text_bounds = np.searchsorted(spans.text, np.arange(len(texts) + 1))
                _, means = best_passages(averages(weights, buckets, bounds)[number], text_bounds)
                scores.append(1 / (1 + np.exp(-(means + bias))))
            return [np.concatenate(scores)]

        return score

    return with_text_columns(documents, [("toxicity", T.DoubleType())], make, keep_column=keep_text)
