"""Live device monitors: the same events however the log arrives. All beats are made up for these tests."""

import os
import random
from datetime import timedelta

import pytest

from ripplog.operators import liveness
from ripplog.streaming import silences
from ripplog.streaming.source import table_stream

from .helpers import T0, rows_of

SCHEMA = "device string, ts timestamp"
WATCHES = {
    "alerts": (silences.timeout_watch(20, 5), lambda beats: liveness.heartbeat_events(beats, 20, 5)),
    "presence": (silences.timeout_watch(60, 5, "presence", announce_first=True),
                 lambda beats: liveness.heartbeat_events(beats, 60, 5, announce_first=True, style="presence")),
    "tiers": (silences.tier_watch(), liveness.heartbeat_escalation),
}


def made_up_beats():
    rng = random.Random(7)
    beats = [(f"d{rng.randint(0, 4)}", T0 + timedelta(seconds=rng.choice([rng.randint(0, 300), rng.randint(0, 40_000)]))) for _ in range(160)]
    return beats + beats[:10] + [(None, T0), ("late", T0 + timedelta(seconds=3)), ("d0", None)]


@pytest.mark.parametrize("kind", WATCHES)
@pytest.mark.parametrize("pieces", [1, 4])
def test_any_cut_and_restart_gives_the_batch_events(spark, tmp_path, kind, pieces):
    watch, expected = WATCHES[kind]
    beats = made_up_beats()
    random.Random(pieces).shuffle(beats)
    for i in range(pieces):
        spark.createDataFrame(beats[i::pieces], SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        # Each piece is read by a stream that was stopped before.
        stream = table_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], SCHEMA).schema)
        silences.watch_devices(stream, watch, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert os.path.exists(tmp_path / "out" / silences.TOPIC / "results" / f"batch_id={i}")
    clean = spark.createDataFrame([b for b in beats if None not in b], SCHEMA).distinct()
    columns = ("device", "ts", "event") if kind == "tiers" else ("device", "ts", "event", "message")
    assert rows_of(silences.status_events(spark, str(tmp_path / "out")), *columns) == rows_of(expected(clean), *columns)
    states = rows_of(silences.device_states(spark, str(tmp_path / "out")), "device", "last_seen", "status")
    assert states == rows_of(liveness.device_status(clean), "device", "last_seen", "status")
