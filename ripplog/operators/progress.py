"""Consumer progress: committed positions, lag, resume points, reset plans and lag alerts.

A committed offset names the *next* record to read. The log end is the largest
offset + 1, so transaction markers and gaps count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .log import end_offsets
from .ordered import (
    count_between, offset_bucket, time_bucket, with_filled, with_previous, with_running_max, with_running_sums,
)

GTP = ["group", "topic", "partition"]


def current_offsets(commits: DataFrame) -> DataFrame:
    """Every (group, topic, partition) in the commit history with its current offset:
    the latest non-null commit by time, ties to the larger offset; null with none."""
    latest = F.max(F.when(F.col("committed_offset").isNotNull(),
                          F.struct("committed_at", "committed_offset")))
    return commits.groupBy(*GTP).agg(latest.alias("_c")).select(*GTP, F.col("_c.committed_offset").alias("current_offset"))


def consumer_lag(commits: DataFrame, extents: DataFrame) -> DataFrame:
    """Lag of every group partition: end offset minus current offset, or minus the start
    offset when the group never committed. Partitions missing from the log give null."""
    cur = current_offsets(commits)
    ext = extents.select("topic", "partition", "start_offset", "end_offset")
    j = cur.join(ext, ["topic", "partition"], "left")
    lag = F.col("end_offset") - F.coalesce(F.col("current_offset"), F.col("start_offset"))
    return j.select(*GTP, "current_offset", "end_offset", lag.alias("lag"))


def group_total_lag(lag: DataFrame) -> DataFrame:
    """Per (group, topic): partitions, never-committed partitions, total and largest lag."""
    return lag.groupBy("group", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count_if(F.col("current_offset").isNull()).alias("uncommitted"),
        F.coalesce(F.sum("lag"), F.lit(0)).cast("bigint").alias("total_lag"),
        F.max("lag").alias("max_lag"),
    )


def resume_from_commit(commits: DataFrame, records: DataFrame, reset: str = "earliest") -> DataFrame:
    """Records a restarted consumer of each group would receive: from its current offset,
    or, with no commit, everything (reset earliest) or nothing (reset latest)."""
    cur = current_offsets(commits)
    if reset not in ("earliest", "latest"):
        raise ValueError(f"unknown reset policy {reset!r}")
    j = cur.join(records.select("topic", "partition", "offset"), ["topic", "partition"])
    if reset == "earliest":
        keep = F.col("current_offset").isNull() | (F.col("offset") >= F.col("current_offset"))
    else:
        keep = F.col("current_offset").isNotNull() & (F.col("offset") >= F.col("current_offset"))
    return j.where(keep).select(*GTP, "offset")


def reset_points(records: DataFrame, at: Column) -> DataFrame:
    """Per (topic, partition): first offset, log end, and the smallest offset whose record time is at or
    after ``at``. Repeated records change nothing."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.min(F.when(F.col("timestamp") >= at, F.col("offset"))).alias("at_offset"))


def offset_reset(commits: DataFrame, records: DataFrame, strategies: Sequence[str], at: Column) -> DataFrame:
    """Reset plan for every group partition and strategy, clamped to [start, end].

    Strategies: ``shift+N`` / ``shift-N`` from the current offset (start when none),
    ``to:N`` (offset N), ``earliest``, ``latest`` and ``datetime`` (first record at or
    after ``at``, else the end). Only the plan is returned; appending it to the
    commits applies it.
    """
    cur = current_offsets(commits)
    j = cur.join(reset_points(records, at), ["topic", "partition"])
    base = F.coalesce(F.col("current_offset"), F.col("start_offset"))
    plans = []
    for s in strategies:
        if s.startswith("shift"):
            target = base + F.lit(int(s[len("shift"):]))
        elif s.startswith("to:"):
            target = F.lit(int(s[len("to:"):])).cast("bigint")
        elif s == "earliest":
            target = F.col("start_offset")
        elif s == "latest":
            target = F.col("end_offset")
        elif s == "datetime":
            target = F.coalesce(F.col("at_offset"), F.col("end_offset"))
        else:
            raise ValueError(f"unknown reset strategy {s!r}")
        clamped = F.least(F.greatest(target, F.col("start_offset")), F.col("end_offset"))
        plans.append(F.struct(F.lit(s).alias("strategy"), clamped.alias("new_offset")))
    return (j.select(*GTP, F.explode(F.array(*plans)).alias("_p"))
            .select(*GTP, "_p.strategy", "_p.new_offset"))


def replay_backlog(commits: DataFrame, records: DataFrame, at: Column) -> DataFrame:
    """Records each group would process again if reset to ``at``: per (group, topic), the
    records with ``new_offset <= offset < current_offset`` and the partitions holding any."""
    plan = offset_reset(commits, records, ["datetime"], at)
    cur = current_offsets(commits)
    span = plan.join(cur, GTP).select(*GTP, "new_offset", "current_offset")
    both = count_between(span, records, ["topic", "partition"], "new_offset", "current_offset", "offset", "_inside",
                         GTP)
    replayed = F.when(F.col("current_offset") > F.col("new_offset"), F.col("_inside")).otherwise(F.lit(0))
    return (both.withColumn("_n", replayed).groupBy("group", "topic")
            .agg(F.sum("_n").cast("bigint").alias("replayed"), F.count_if(F.col("_n") > 0).alias("partitions")))


def consumer_lag_history(commits: DataFrame, records: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Lag of every group partition at each of its commits.

    For a commit at time t the log end then was 1 + the largest offset written at
    or before t (record times are not monotone in offset), or the partition's first
    offset when nothing was written yet. A running maximum over each partition's
    records and the commit times merged in time order gives it in one pass.
    """
    samples = (commits.where(F.col("committed_offset").isNotNull())
               .groupBy(*GTP, "committed_at").agg(F.max("committed_offset").alias("committed_offset")))
    ext = end_offsets(records).select("topic", "partition", "start_offset")
    samples = samples.join(ext, ["topic", "partition"])
    sample_rows = samples.select("topic", "partition", F.col("committed_at").alias("_t"), F.lit(1).alias("_kind"),
                                 F.lit(None).cast("bigint").alias("_off"),
                                 F.struct("group", "committed_at", "committed_offset", "start_offset").alias("_s"))
    log_rows = records.select("topic", "partition", F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"),
                              F.col("offset").alias("_off"), F.lit(None).cast(sample_rows.schema["_s"].dataType).alias("_s"))
    merged = with_running_max(sample_rows.unionByName(log_rows), ["topic", "partition"], ["_t", "_kind"],
                              F.col("_off"), time_bucket(F.col("_t"), bucket_seconds), "_max")
    out = merged.where(F.col("_kind") == 1).select(
        F.col("_s.group").alias("group"), "topic", "partition", F.col("_s.committed_at").alias("sampled_at"),
        F.col("_s.committed_offset").alias("committed_offset"),
        F.coalesce(F.col("_max") + 1, F.col("_s.start_offset")).alias("end_at"))
    return out.withColumn("lag", F.col("end_at") - F.col("committed_offset"))


def lag_alert(samples: DataFrame, max_lag: int = 1000, rising_for_s: int = 1800,
              bucket_seconds: int = 86400) -> DataFrame:
    """Samples whose lag is above ``max_lag``, or that end a run of rising lag lasting at
    least ``rising_for``. A run starts at the last non-rising sample before it."""
    keys = GTP
    prev = with_previous(samples, keys, ["sampled_at"], ["lag"], time_bucket(F.col("sampled_at"), bucket_seconds))
    rises = F.coalesce(F.col("lag") > F.col("prev_lag"), F.lit(False))
    marked = prev.withColumn("_rises", rises).withColumn("_calm_at", F.when(~F.col("_rises"), F.col("sampled_at")))
    filled = with_filled(marked, keys, ["sampled_at"], ["_calm_at"], time_bucket(F.col("sampled_at"), bucket_seconds),
                         "run_", forward=True, inclusive=True)
    rising = F.col("_rises") & F.coalesce(
        F.col("sampled_at") >= F.col("run__calm_at") + F.make_interval(secs=F.lit(rising_for_s)), F.lit(False))
    out = filled.select(*keys, "sampled_at", "lag", (F.col("lag") > max_lag).alias("above"), rising.alias("rising"))
    return out.where(F.col("above") | F.col("rising"))


def unread_retention_loss(commits: DataFrame, records: DataFrame, max_age_s: int = 3 * 86400) -> DataFrame:
    """Per group partition: unread records, how many of them retention deletes, and when the next ones go.

    Records older than ``max_age_s`` before the latest time in their topic are lost. Transaction markers
    are never read and don't count. Each group's position is merged into its partition's records, which
    are counted from the end back, so that no group is paired with every record.
    """
    newest = F.broadcast(records.groupBy("topic").agg(F.max("timestamp").alias("_newest")))
    age = F.make_interval(secs=F.lit(max_age_s))
    expired = F.col("timestamp") < F.col("_newest") - age
    is_data = F.col("marker").isNull()
    log_rows = records.join(newest, "topic").select(
        "topic", "partition", (-F.col("offset")).alias("_back"), F.lit(0).alias("_kind"), is_data.cast("bigint").alias("_unread"),
        (is_data & expired).cast("bigint").alias("_expired"),
        F.when(is_data & ~expired, -F.unix_micros("timestamp")).alias("_left"), F.lit(None).cast("string").alias("group"))
    places = current_offsets(commits).select(
        "topic", "partition", (-F.coalesce("current_offset", F.lit(0))).alias("_back"), F.lit(1).alias("_kind"),
        F.lit(0).cast("bigint").alias("_unread"), F.lit(0).cast("bigint").alias("_expired"),
        F.lit(None).cast("bigint").alias("_left"), "group")
    known = places.join(F.broadcast(records.select("topic", "partition").distinct()), ["topic", "partition"], "left_semi")
    merged = log_rows.unionByName(known)
    keys, order, bucket = ["topic", "partition"], ["_back", "_kind"], offset_bucket(F.col("_back"))
    counted = with_running_sums(merged, keys, order, {"unread": F.col("_unread"), "expired": F.col("_expired")}, bucket)
    timed = with_running_max(counted, keys, order, F.col("_left"), bucket, "_next")
    return timed.where(F.col("_kind") == 1).select(
        *GTP, "unread", "expired", (F.timestamp_micros(-F.col("_next")) + age).alias("next_loss_at"))
