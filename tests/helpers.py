"""Small builders for hand-made log rows used across the tests."""

from datetime import datetime, timedelta, timezone

from ripplog.sources.schemas import TOPIC_RECORDS

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def log_rows(spark, rows):
    """rows: (topic, partition, offset, seconds, key, value[, producer_id, marker])."""
    full = []
    for r in rows:
        topic, part, off, secs, key, value = r[:6]
        pid = r[6] if len(r) > 6 else None
        marker = r[7] if len(r) > 7 else None
        full.append((topic, part, off, at(secs), key, value, None, pid, marker))
    return spark.createDataFrame(full, TOPIC_RECORDS)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def elapsed(ts) -> float:
    """Seconds from T0 to a collected timestamp (collected timestamps are naive UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - T0).total_seconds()
