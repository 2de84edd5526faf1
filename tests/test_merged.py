"""Tables merged by micro-batch, and records that count once."""

import random
import tempfile

from pyspark.sql import functions as F

from ripplog.streaming.merged import MergedTable, runs_up_to, whole_runs
from ripplog.streaming.once import seen_offsets, unseen_records


def test_runs_hold_every_batch_once():
    for batches in range(200):
        held = [n for run in runs_up_to(batches) for n in range(run - (run & -run), run)]
        assert sorted(held) == list(range(batches))
        assert len(runs_up_to(batches)) == bin(batches).count("1")


def test_merged_sums_after_each_batch_and_repetition(spark):
    folder = tempfile.mkdtemp(prefix="ripplog-merged-")
    table = MergedTable(folder, "key string, n bigint", ["key"], [F.sum("n").alias("n")])
    assert table.rows(spark).count() == 0
    want = {}
    for batch in range(6):
        piece = [("a", 1), (None, batch), (f"k{batch % 2}", 5)]
        rows = spark.createDataFrame(piece, table.schema)
        if batch in (3, 4):
            table.merge(spark.createDataFrame([("a", 100)], table.schema), batch)  # an attempt that is repeated below
        table.merge(rows, batch)
        for key, n in piece:
            want[key] = want.get(key, 0) + n
        assert whole_runs(spark, folder) == batch + 1
        assert {r.key: r.n for r in table.rows(spark).collect()} == want


def test_offsets_count_once_in_any_order(spark):
    """Copies within a batch, across batches and at the edges of a bitmap; a repeated batch gives the same rows."""
    draw = random.Random(5)
    edges = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 65537, 3_000_000_000]
    seen = seen_offsets(tempfile.mkdtemp(prefix="ripplog-seen-"))
    known = set()
    for batch in range(4):
        piece = [(draw.choice("ab"), draw.randrange(2), draw.choice(edges + list(range(100, 120)))) for _ in range(40)]
        rows = spark.createDataFrame([(*row, "v") for row in piece], "topic string, partition int, offset bigint, value string")
        if batch == 2:
            unseen_records(rows, batch, seen)
        fresh = [tuple(r)[:3] for r in unseen_records(rows, batch, seen).collect()]
        assert sorted(fresh) == sorted(set(piece) - known)
        known |= set(piece)
