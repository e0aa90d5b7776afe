"""How far apart the sources of each language are in the words they use.

Every source of a language has a smoothed frequency for every term that the language
keeps, and two sources differ by the triangular discrimination of their
frequencies, (p - q)^2 / (p + q), summed over all terms. A frequency depends only on
how often the source uses the term, so terms are not compared one by one: for
every source and count there is a bitmap of the terms used that often. The
bitmaps of two sources meet by AND, and a popcount gives the number of terms with
that pair of counts, which is multiplied by their common difference. The terms
that a source never uses are the complement of its other bitmaps.

Terms are dealt into chunks by hash, so each task holds the bitmaps of a bounded
number of counts, and sums over chunks are exact, since all numbers are integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.session import materialize

#: ASCII capitals become small letters; other ASCII characters but letters separate terms.
TERM_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Frequencies are whole numbers of this part.
SCALE = 1_000_000_000
#: Long texts are split into terms by stretches of about this many bytes.
STRETCH_BYTES = 1 << 20
#: Counts that a task gathers before it passes them on.
GATHERED = 500_000
#: Counts that meet in one task of the comparison, on average.
CHUNK_COUNTS = 20_000
#: Sources that a task of the comparison takes as first of a pair.
FIRST_SOURCES = 200
COUNTED = "lang string, source string, term string, n long, documents long"


def document_terms(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text."""
    found, start = Counter(), 0
    text = text.translate(TERM_BYTES)
    while start < len(text):
        end = text.find(b" ", start + STRETCH_BYTES)
        end = len(text) if end < 0 else end
        found.update(text[start:end].split())
        start = end
    return found


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by group; the empty term counts a group's documents."""
    names = [field.split()[0] for field in COUNTED.split(", ")]
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def gathered() -> Iterator[pa.RecordBatch]:
        rows = ((*group, term, n, documents[group][term]) for group, own in counts.items() for term, n in own.items())
        while part := list(islice(rows, 50_000)):
            columns = [pa.array(c) for c in zip(*part, strict=True)]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            group = lang.as_py() or "", source.as_py() or ""
            found = document_terms(text.cast(pa.binary()).as_py() or b"")
            counts[group].update(found)
            documents[group].update(found.keys())
            counts[group][b""] += 0
            documents[group][b""] += 1
        if sum(map(len, counts.values())) > GATHERED:
            yield from gathered()
    yield from gathered()


def difference(p: int, q: int) -> int:
    return (p - q) * (p - q) // (p + q)


def compare_chunk(table: pa.Table, top: int) -> tuple[list, list, list, list]:
    """Differences of all pairs of sources over the terms of one chunk, and each source's leading terms.

    ``table`` has a row per source with the empty term, its number of words, those of
    the language and the size of its vocabulary, and a row per source and term used.
    """
    columns = (table.column(c).to_pylist() for c in ("source", "term", "n", "lang_words", "vocabulary", "first"))
    size, words, first, used, bits = 0, {}, set(), [], {}
    for source, term, n, of_lang, vocabulary, is_first in zip(*columns, strict=True):
        if term:
            used.append((source, term, n))
            bits.setdefault(term, len(bits))
        else:
            size, words[source], words[None] = vocabulary, n, of_lang
            if is_first:
                first.add(source)
    out = ([], [], [], [])

    def add(*row):
        for column, value in zip(out, row, strict=True):
            column.append(value)

    def frequency(source: str | None, n: int) -> int:
        return 1 + SCALE * (n + 2) // (words[source] + 2 * size)

    everything = (1 << len(bits)) - 1
    maps = {source: defaultdict(int) for source in words if source is not None}
    totals = Counter()
    for source, term, n in used:
        maps[source][n] |= 1 << bits[term]
        totals[term] += n
    levels = {}
    for source, by_count in maps.items():
        unused = everything
        for terms in by_count.values():
            unused ^= terms
        by_count[0] = unused
        by_frequency = [(frequency(source, n), terms) for n, terms in by_count.items() if terms]
        levels[source] = sorted(by_frequency, key=lambda level: -level[1].bit_count())
    for a in first:
        for b in levels:
            if b > a:
                value = 0
                for p, terms in levels[a]:
                    for q, others in levels[b]:
                        if both := terms & others:
                            value += both.bit_count() * difference(p, q)
                            terms ^= both
                            if not terms:
                                break
                add(a, "pair", b, value)
                add(b, "pair", a, value)

    leading = defaultdict(list)
    for source, term, n in used:
        if source in first and (p := frequency(source, n)) > (q := frequency(None, totals[term])):
            leading[source].append((-difference(p, q), term.encode(), term))
    for source, terms in leading.items():
        for value, _, term in sorted(terms)[:top]:
            add(source, "term", term, -value)
    return out


def numbers(count: str) -> Column:
    """A row for each number from 0 up to the column ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def audit_sources(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language in ``documents``.

    Part ``pair`` ranks all other sources of the language by their difference, and
    part ``term`` the ``top`` terms that set the source apart from its whole
    language by being more frequent; ties go to the smaller item. Terms are runs of
    ASCII letters and characters outside ASCII. Those in fewer than
    ``min_documents`` documents of a language are left out. Missing texts,
    languages and sources count as empty. Where no term is kept, all differences
    are 0; a table without rows gives none.
    """
    rows = documents.select("lang", "source", "text")
    by_group = rows.mapInArrow(count_terms, COUNTED).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )
    by_term = by_group.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("used")
    )
    kept = by_term.where((F.col("documents") >= min_documents) | (F.col("term") == "")).select("lang", "term", "used")
    kept = materialize(kept, "term-counts")

    counts = kept.select("lang", "term", F.inline("used"))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = kept.groupBy("lang").agg(
        F.count_if(F.col("term") != "").alias("vocabulary"), F.sum(F.size("used")).alias("counts"),
        F.max(F.when(F.col("term") == "", F.size("used"))).alias("sources"),
        F.sum(F.aggregate("used", F.lit(0).cast("long"), lambda total, use: total + use["n"])).alias("lang_words"),
    )
    langs = langs.select(
        "lang", "vocabulary", "lang_words",
        F.ceil(F.col("counts") / CHUNK_COUNTS).alias("chunks"), F.ceil(F.col("sources") / FIRST_SOURCES).alias("parts"),
    )
    # Every chunk of terms needs every source of the language; where there are many, the first ones of the pairs are dealt out as well.
    heads = groups.join(langs, "lang").withColumn("chunk", numbers("chunks")).withColumn("part", numbers("parts"))
    heads = heads.select(
        "lang", "chunk", "part", "source", F.lit("").alias("term"), "n", "lang_words", "vocabulary",
        (F.pmod(F.xxhash64("source"), "parts") == F.col("part")).alias("first"),
    )
    uses = kept.where("term != ''").join(langs, "lang").withColumn("part", numbers("parts")).select(
        "lang", F.pmod(F.xxhash64("term"), "chunks").alias("chunk"), "part", "term", F.inline("used")
    )
    none = F.lit(None).cast("long")
    uses = uses.select(
        "lang", "chunk", "part", "source", "term", "n", none.alias("lang_words"), none.alias("vocabulary"), F.lit(None).cast("boolean").alias("first")
    )

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        source, part, item, value = compare_chunk(table, top)
        columns = [pa.array([key[0].as_py()] * len(source), pa.string()), *(pa.array(c, pa.string()) for c in (source, part, item))]
        return pa.table([*columns, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    # Dealt by all three, since the joins above leave the rows dealt by language alone.
    dealt = heads.union(uses).repartition("lang", "chunk", "part")
    compared = dealt.groupBy("lang", "chunk", "part").applyInArrow(
        compare, "lang string, source string, part string, item string, value long"
    )
    total = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = total.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
