"""Device liveness from heartbeats: status, outage and recovery events, escalation tiers.

Time is event time: each heartbeat's record timestamp, and an explicit
``as_of`` (by default the latest heartbeat), so replays are deterministic.
Every rule looks at one beat and the device's next beat, which a bucketed
scan finds in parallel even for a device that sends a large share of beats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .log import day_of, scalar
from .ordered import time_bucket, with_next

_US = 1_000_000


def heartbeats(records: DataFrame) -> DataFrame:
    """(device, ts): the record key and time of every keyed heartbeat, once per device and time."""
    return (records.where(F.col("key").isNotNull())
            .select(F.col("key").alias("device"), F.col("timestamp").alias("ts")).dropDuplicates())


def latest_beat(beats: DataFrame) -> Column:
    """The latest heartbeat time, as a literal."""
    return scalar(beats, F.max("ts"))


def device_status(beats: DataFrame, timeout_s: float = 20, as_of: Column | None = None) -> DataFrame:
    """Last heartbeat, whole seconds since it, and ONLINE/OFFLINE as of ``as_of``
    (OFFLINE when the silence exceeds the timeout). One row per tracked device."""
    as_of = latest_beat(beats) if as_of is None else as_of
    last = beats.where(F.col("ts") <= as_of).groupBy("device").agg(F.max("ts").alias("last_seen"))
    age_us = F.unix_micros(as_of) - F.unix_micros(F.col("last_seen"))
    return last.select(
        "device", "last_seen", F.floor(age_us / F.lit(_US)).cast("bigint").alias("age_s"),
        F.when(age_us > F.lit(int(timeout_s * _US)), "OFFLINE").otherwise("ONLINE").alias("status"))


def _with_next_beat(beats: DataFrame, as_of: Column, bucket_seconds: int) -> DataFrame:
    b = beats.where(F.col("ts") <= as_of)
    return with_next(b, ["device"], ["ts"], ["ts"], time_bucket(F.col("ts"), bucket_seconds))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, like 2026-03-01T00:00:05.000Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def heartbeat_events(beats: DataFrame, timeout_s: float, check_every_s: float | None = None,
                     as_of: Column | None = None, announce_first: bool = False, style: str = "alerts",
                     bucket_seconds: int = 3600) -> DataFrame:
    """OFFLINE once per outage and ONLINE on recovery (and, with ``announce_first``, ONLINE
    at each device's first beat).

    For a beat at t with next beat n: without a check period an outage is stamped
    t + T when coalesce(n, as_of) - t > T. With a period P it is stamped at d, the
    first multiple of P after the epoch strictly after t + T, when d < n, or n is
    null and d <= as_of. ``style`` picks the messages: 'alerts' (``is OFFLINE (last
    heartbeat Ns ago)`` / ``is back ONLINE``) or 'presence' (``offline since <t>`` /
    ``was online @ <ts>``).
    """
    as_of = latest_beat(beats) if as_of is None else as_of
    out = gap_events(_with_next_beat(beats, as_of, bucket_seconds), as_of, timeout_s, check_every_s, style).drop("since")
    if announce_first:
        first = beats.where(F.col("ts") <= as_of).groupBy("device").agg(F.min("ts").alias("ts"))
        out = out.unionByName(first_events(first, style))
    return out


def gap_events(gaps: DataFrame, as_of: Column, timeout_s: float, check_every_s: float | None, style: str) -> DataFrame:
    """Events of beats with their next ones (device, ts, next_ts). ``since`` names the beat before the silence."""
    t_us = F.unix_micros("ts")
    n_us = F.unix_micros("next_ts")
    timeout_us = int(timeout_s * _US)
    if check_every_s is None:
        d_us = t_us + F.lit(timeout_us)
        outage = (F.coalesce(n_us, F.unix_micros(as_of)) - t_us) > F.lit(timeout_us)
    else:
        p = int(check_every_s * _US)
        d_us = (F.floor((t_us + F.lit(timeout_us)) / F.lit(p)) + 1) * F.lit(p)
        outage = F.coalesce(d_us < n_us, F.col("next_ts").isNull() & (d_us <= F.unix_micros(as_of)))
    gaps = gaps.where(outage).withColumn("_d", F.timestamp_micros(d_us.cast("bigint")))
    if style == "alerts":
        off_msg = F.format_string("%s is OFFLINE (last heartbeat %ds ago)", F.col("device"),
                                  F.floor((F.unix_micros("_d") - t_us) / F.lit(_US)).cast("bigint"))
        on_msg = F.concat(F.col("device"), F.lit(" is back ONLINE"))
    elif style == "presence":
        off_msg = F.concat(F.col("device"), F.lit(" offline since "), iso_millis(F.col("ts")))
        on_msg = F.concat(F.col("device"), F.lit(" was online @ "), iso_millis(F.col("next_ts")))
    else:
        raise ValueError(f"unknown message style {style!r}")
    since = F.col("ts").alias("since")
    offline = gaps.select("device", since, F.col("_d").alias("ts"), F.lit("OFFLINE").alias("event"), off_msg.alias("message"))
    online = gaps.where(F.col("next_ts").isNotNull()).select(
        "device", since, F.col("next_ts").alias("ts"), F.lit("ONLINE").alias("event"), on_msg.alias("message"))
    return offline.unionByName(online)


def first_events(first: DataFrame, style: str) -> DataFrame:
    """The ONLINE event of each device's first beat."""
    msg = (F.concat(F.col("device"), F.lit(" was online @ "), iso_millis(F.col("ts"))) if style == "presence"
           else F.concat(F.col("device"), F.lit(" is ONLINE")))
    return first.select("device", "ts", F.lit("ONLINE").alias("event"), msg.alias("message"))


# Escalation tiers of silence: a warning after 2 hours, a failure after 3 hours.
DEFAULT_TIERS = [("warning", 2 * 3600), ("failure", 3 * 3600)]


def heartbeat_escalation(beats: DataFrame, tiers: Sequence[tuple[str, float]] = DEFAULT_TIERS,
                         as_of: Column | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """One event per tier whose silence a gap exceeds, stamped t + tier, and 'online' at
    the next beat when any tier fired in the gap."""
    as_of = latest_beat(beats) if as_of is None else as_of
    return gap_tiers(_with_next_beat(beats, as_of, bucket_seconds), as_of, tiers).drop("since")


def gap_tiers(gaps: DataFrame, as_of: Column, tiers: Sequence[tuple[str, float]]) -> DataFrame:
    """Tier events of beats with their next ones (device, ts, next_ts). ``since`` names the beat before the silence."""
    nb = gaps.withColumn("_gap", F.coalesce(F.unix_micros("next_ts"), F.unix_micros(as_of)) - F.unix_micros("ts"))
    fired = F.array(*[F.when(F.col("_gap") > F.lit(int(x * _US)),
                             F.struct(F.timestamp_micros(F.unix_micros("ts") + F.lit(int(x * _US))).alias("ts"),
                                      F.lit(name).alias("event")))
                      for name, x in tiers])
    fired = F.filter(fired, lambda e: e.isNotNull())
    ev = nb.select("device", F.col("ts").alias("since"), "next_ts", fired.alias("_f"))
    tier_rows = ev.select("device", "since", F.explode("_f").alias("_e")).select("device", "since", "_e.ts", "_e.event")
    online = ev.where((F.size("_f") > 0) & F.col("next_ts").isNotNull()).select(
        "device", "since", F.col("next_ts").alias("ts"), F.lit("online").alias("event"))
    return tier_rows.unionByName(online)


def device_outage_summary(beats: DataFrame, tiers: Sequence[tuple[str, float]] = DEFAULT_TIERS,
                          as_of: Column | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Per device: beats, gaps over each tier (warnings, failures) and the longest gap in seconds."""
    as_of = latest_beat(beats) if as_of is None else as_of
    nb = _with_next_beat(beats, as_of, bucket_seconds)
    gap_us = F.coalesce(F.unix_micros("next_ts"), F.unix_micros(as_of)) - F.unix_micros("ts")
    (w_name, w_s), (f_name, f_s) = tiers[0], tiers[1]
    return nb.groupBy("device").agg(
        F.count(F.lit(1)).alias("beats"),
        F.count_if(gap_us > F.lit(int(w_s * _US))).alias("warnings"),
        F.count_if(gap_us > F.lit(int(f_s * _US))).alias("failures"),
        F.floor(F.max(gap_us) / F.lit(_US)).cast("bigint").alias("longest_gap_s"))


def approx_active_devices_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices sending heartbeats per UTC day (HyperLogLog++)."""
    return (records.where(F.col("key").isNotNull()).groupBy(day_of(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_devices")))


def technician_worklist(installed: DataFrame, beats: DataFrame, patients: DataFrame,
                        tiers: Sequence[tuple[str, float]] = DEFAULT_TIERS) -> DataFrame:
    """Installed devices silent for longer than a tier, with the patient and hospital to visit.

    The silence runs from the later of the last heartbeat and the install to the latest heartbeat of any
    device. The level is the longest tier that it exceeds. Devices never heard are listed too.
    """
    last = materialize(beats.groupBy("device").agg(F.max("ts").alias("ts")))
    as_of = latest_beat(last)
    heard = installed.join(last.select(F.col("device").alias("device_id"), F.col("ts").alias("last_seen")), "device_id", "left")
    silence = F.unix_micros(as_of) - F.unix_micros(F.greatest("last_seen", "installed_at"))
    level = F.coalesce(*[F.when(F.col("_us") > F.lit(int(seconds * _US)), F.lit(name))
                         for name, seconds in sorted(tiers, key=lambda tier: -tier[1])])
    silent = heard.withColumn("_us", silence).withColumn("level", level).where(F.col("level").isNotNull())
    return silent.join(patients.select("patient_id", "hospital_id"), "patient_id", "left").select(
        "device_id", "patient_id", "hospital_id", "installed_at", "last_seen",
        F.floor(F.col("_us") / F.lit(_US)).cast("bigint").alias("silent_s"), "level")
