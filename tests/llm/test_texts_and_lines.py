"""Hash ring sharding and line removal against plain Python, on rows made up for the test."""

from collections import Counter, defaultdict

import pytest

from lodgelink.llm import line_dedup, sharding

LONG = "a line that many texts share"
ROWS = [
    (1, f"{LONG}\nown text one", 9), (2, f"  {LONG.upper()}\t\nshort\nshort", None), (3, None, 1), (4, "", 1),
    (2, f"{LONG}\nsame id, other text", 3), (None, f"x\n{LONG}", 4), (None, f"x\n{LONG}", 4), (7, "\n\n\n" + LONG * 300, 5),
    (8, f"{LONG}\n{LONG}", 5), (8, f"{LONG}\n{LONG}", 5),
]


def test_lines_stay_in_the_smallest_document(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, n_lines int")
    last = 2**63 - 1
    holders = defaultdict(set)
    for doc, text, _ in ROWS:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\f\r").lower()].add(last if doc is None else doc)
    expected = []
    for doc, text, _ in ROWS:
        lines = (text or "").split("\n")
        key = [line.strip(" \t\n\x0b\f\r").lower() for line in lines]
        kept = [
            line for line, k in zip(lines, key, strict=True) if len(k) < 10 or min(holders[k]) == (last if doc is None else doc)
        ]
        expected.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped", "keep_runs"]
    rows = found.collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.text) for r in rows) == sorted(expected)
    assert all(sum(run.length for run in r.keep_runs) == r.n_lines - r.n_dropped for r in rows)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_shards_take_equally_many_rows(spark):
    rows = spark.createDataFrame([(i if i % 3 else None, i) for i in range(1000)], "key long, shard int")
    placed = sharding.assign_shards(rows.withColumnRenamed("shard", "n"), "key", shards=7).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(r.n for r in placed) == list(range(1000))
    assert {len(own) for own in slots.values()} <= {142, 143} and len(slots) == 7
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.assign_shards(rows.limit(0), "key", 7).count() == 0


def test_slack_leaves_more_rows_in_their_own_shard():
    points = sharding.ring_points(5, 16, 512)
    counts = {cell: 10 for cell in range(512)}
    moved = []
    for slack in (0.0, 0.25):
        free = sharding.capacities(5120, 5, slack)
        layout = sharding.lay_out(counts, points, free)
        loads = Counter()
        for part in layout:
            loads[part["shard"]] += part["last"] - part["first"] + 1
        assert sum(loads.values()) == 5120 and all(loads[s] <= free[s] for s in loads)
        moved.append(len(layout))
    assert moved[1] <= moved[0]


def test_checksums_of_null_texts(spark):
    df = spark.createDataFrame([(1, None), (2, "é")], "doc_id long, text string")
    found = {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(df, 2).collect()}
    assert found[1] == (8, 0) and found[2][0] == 10


@pytest.mark.parametrize("shards", [8, 16, 32])
def test_one_more_shard_moves_few_rows(shards):
    counts = Counter(i * 2_654_435_761 % 1_000_003 % sharding.CELLS for i in range(50_000))

    def places(n):
        layout = sharding.lay_out(counts, sharding.ring_points(n, 64), sharding.capacities(50_000, n, 0))
        return {(part["cell"], rank): part["shard"] for part in layout for rank in range(part["first"], part["last"] + 1)}

    before, after = places(shards), places(shards + 1)
    assert sum(before[row] != after[row] for row in before) < 2 * 50_000 / (shards + 1)
