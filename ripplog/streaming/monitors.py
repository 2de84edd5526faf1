"""Stateful device monitors over a heartbeat stream (event time, keyed state, timers).

One function serves three monitors: OFFLINE/ONLINE alerts with a periodic
check, presence announcements, and escalation tiers. State per device holds the
last released beat, which events its current silence has fired, and beats not
yet released. Beats are released in time order once the watermark passes them,
so rows arriving out of order inside a micro-batch are handled; silences are
reported by event-time timers once the watermark passes their deadline. The
state lives in the checkpoint, so a restarted monitor remembers every device.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .source import run_available

# State functions run in Python workers; ship this module's code with them so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_US = 1_000_000

STATE_SCHEMA = "last_us long, fired int, pending array<long>"
EVENT_SCHEMA = "device string, ts_us long, event string, message string"


@dataclass(frozen=True)
class MonitorRules:
    """What the monitor reports.

    ``timeout_s`` with ``check_every_s``: an outage at the first check (multiple of
    the period since the epoch) strictly after last beat + timeout. ``tiers``
    instead: one event per (name, seconds) tier when the silence exceeds it.
    """
    timeout_s: float = 20
    check_every_s: float | None = 5
    tiers: Sequence[tuple[str, float]] = ()
    announce_first: bool = False
    style: str = "alerts"


def _iso_ms(us: int) -> str:
    return pd.Timestamp(us // 1000, unit="ms").strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def _deadlines(rules: MonitorRules, last: int) -> list[tuple[int, str]]:
    """(time, event) of every silence event that can follow a beat at ``last``."""
    if rules.tiers:
        return [(last + int(x * _US), name) for name, x in rules.tiers]
    t = int(rules.timeout_s * _US)
    if rules.check_every_s is None:
        return [(last + t, "OFFLINE")]
    p = int(rules.check_every_s * _US)
    return [(((last + t) // p + 1) * p, "OFFLINE")]


def _silence_row(rules: MonitorRules, device: str, last: int, at: int, event: str) -> tuple:
    if rules.tiers:
        return (device, at, event, event)
    if rules.style == "presence":
        return (device, at, "OFFLINE", f"{device} offline since {_iso_ms(last)}")
    return (device, at, "OFFLINE", f"{device} is OFFLINE (last heartbeat {(at - last) // _US}s ago)")


def _back_row(rules: MonitorRules, device: str, at: int) -> tuple:
    if rules.tiers:
        return (device, at, "online", "online")
    if rules.style == "presence":
        return (device, at, "ONLINE", f"{device} was online @ {_iso_ms(at)}")
    return (device, at, "ONLINE", f"{device} is back ONLINE")


def make_monitor(rules: MonitorRules, clock: str = "event"):
    """The per-device state function for ``applyInPandasWithState``.

    A silence event whose deadline falls inside a gap (deadline < next beat) is
    emitted when the next beat is released. A trailing silence is emitted once the
    watermark (the stream's event-time clock) passes its deadline: a periodic
    check fires at its check time, a plain timeout strictly after it.

    With ``clock="processing"`` the wall clock replaces the watermark: beats are
    released as they arrive and silences are reported by processing-time timers,
    so a monitor keeps reporting even when every device has gone quiet.
    """
    periodic = rules.check_every_s is not None and not rules.tiers
    live = clock == "processing"

    def monitor(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        device = key[0]
        last, fired, pending = (None, 0, [])
        if state.exists:
            last, fired, pending = state.get
            pending = list(pending or [])
        if not state.hasTimedOut:
            for pdf in batches:
                pending.extend(int(x) for x in pdf["ts_us"].tolist())
        wm_ms = state.getCurrentProcessingTimeMs() if live else max(state.getCurrentWatermarkMs(), 0)
        wm_us = wm_ms * 1000
        beats = sorted(set(pending))
        release = beats if live else [b for b in beats if b // 1000 <= wm_ms]
        keep = [] if live else [b for b in beats if b // 1000 > wm_ms]
        out = []
        for b in release:
            if last is None:
                if rules.announce_first:
                    msg = (f"{device} was online @ {_iso_ms(b)}" if rules.style == "presence"
                           else f"{device} is ONLINE")
                    out.append((device, b, "ONLINE", msg))
                last, fired = b, 0
                continue
            if b <= last:
                continue
            silent = fired > 0
            for i, (at, event) in enumerate(_deadlines(rules, last)):
                if not fired & (1 << i) and at < b:
                    out.append(_silence_row(rules, device, last, at, event))
                    silent = True
            if silent:
                out.append(_back_row(rules, device, b))
            last, fired = b, 0
        timers = [b // 1000 - 1 for b in keep[:1]]
        if last is not None:
            for i, (at, event) in enumerate(_deadlines(rules, last)):
                if fired & (1 << i):
                    continue
                if (at <= wm_us) if periodic else (at < wm_us):
                    out.append(_silence_row(rules, device, last, at, event))
                    fired |= 1 << i
                else:
                    timers.append(at // 1000 - 1 if periodic else at // 1000)
        state.update((last, fired, keep))
        if timers and live:
            state.setTimeoutDuration(max(min(timers) + 1 - wm_ms, 1))
        elif timers:
            state.setTimeoutTimestamp(max(min(timers), wm_ms))
        if out:
            yield pd.DataFrame(out, columns=["device", "ts_us", "event", "message"])

    return monitor


def monitor_stream(beats: DataFrame, rules: MonitorRules, allowed_lateness: str = "0 seconds",
                   clock: str = "event") -> DataFrame:
    """Silence and recovery events of a (device, ts) heartbeat stream.

    Beats of one device at one time count once. With the event clock, rows older
    than the watermark (the newest time seen minus ``allowed_lateness``) are dropped
    as late. With ``clock="processing"`` the wall clock drives the silence checks
    (for live monitoring; run with a processing-time trigger).
    """
    if clock not in ("event", "processing"):
        raise ValueError(f"unknown clock {clock!r}")
    b = beats.where(F.col("device").isNotNull()).withColumn("ts_us", F.unix_micros("ts"))
    if clock == "event":
        b = b.withWatermark("ts", allowed_lateness)
    timeout = GroupStateTimeout.EventTimeTimeout if clock == "event" else GroupStateTimeout.ProcessingTimeTimeout
    events = b.groupBy("device").applyInPandasWithState(
        make_monitor(rules, clock), EVENT_SCHEMA, STATE_SCHEMA, "append", timeout)
    return events.select("device", F.timestamp_micros("ts_us").alias("ts"), "event", "message")


def run_monitor(beats: DataFrame, rules: MonitorRules, status_topic: str, checkpoint: str,
                allowed_lateness: str = "0 seconds") -> None:
    """Run a monitor over everything available and append its events to ``status_topic``."""
    events = monitor_stream(beats, rules, allowed_lateness)
    writer = events.writeStream.outputMode("append").format("parquet").option("path", status_topic)
    run_available(writer, checkpoint)


def monitor_state(spark, checkpoint: str) -> DataFrame:
    """The per-device state a monitor keeps in its checkpoint: last beat and current status
    (OFFLINE when the silence after the last beat has been reported)."""
    st = spark.read.format("statestore").load(checkpoint)
    gs = F.col("value.groupState")
    return st.where(gs["last_us"].isNotNull()).select(
        F.col("key.device").alias("device"), F.timestamp_micros(gs["last_us"]).alias("last_seen"),
        F.when(gs["fired"] > 0, "OFFLINE").otherwise("ONLINE").alias("status"))
