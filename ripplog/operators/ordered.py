"""Order-dependent scans that stay parallel when one key holds much of the data.

A window partitioned only by an entity (a device, a log partition, a word)
puts all of that entity's rows in one task. One hot key can then hold a third
of all rows, and that task becomes the whole job. Every scan here splits
each key's rows into *buckets* of its order (offset ranges or time ranges):

1. the rows are shuffled once by (key, bucket);
2. a per-(key, bucket) summary is aggregated from that shuffle, and a small
   window over the summaries carries values across bucket edges;
3. the carries are joined back (the join keeps the rows' partitioning) and a
   window over (key, bucket) finishes the scan within each bucket.

Steps 2 and 3 read the same shuffle output, which Spark reuses, so the input
is computed and shuffled once however deeply scans are nested. A bucket
column must be monotone in the order (a row later in the order never has a
smaller bucket), and key columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import spread

_B = "_bucket"


def offset_bucket(offset: Column, size: int = 1 << 20) -> Column:
    """Offset range bucket: ``size`` consecutive offsets per bucket."""
    return F.floor(offset / F.lit(size)).cast("bigint")


def time_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Time range bucket of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _row(order: Sequence[str], cols: Sequence[str]) -> Column:
    # Order columns first, so comparing structs compares positions in the order.
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    return F.struct(*fields)


def _attach(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-(key, bucket) carries back to the rows, keeping the rows' partitioning."""
    carries = summary.select(*keys, _B, *[c for c in summary.columns if c.startswith("_c")])
    return df.join(carries, [*keys, _B], "left")


def _prepare(df: DataFrame, bucket: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Add the bucket column and shuffle the rows once by (key, bucket)."""
    d = df.withColumn(_B, bucket)
    return spread(d, *keys, _B)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the row before, per key, in ``order`` (ascending, unique)."""
    d = _prepare(df, bucket, keys)
    summary = (d.groupBy(*keys, _B).agg(F.max(_row(order, cols)).alias("_last"))
               .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_B)))
               .select(*keys, _B, "_carry"))
    j = _attach(d, summary, keys)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    prev = F.coalesce(F.lag(_row(order, cols)).over(w), F.col("_carry"))
    out = j.withColumn("_prev", prev)
    for i, c in enumerate(cols):
        out = out.withColumn(prefix + c, F.col("_prev")[f"_v{i}"])
    return out.drop("_prev", "_carry", _B)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
              bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the row after, per key, in ``order`` (ascending, unique)."""
    d = _prepare(df, bucket, keys)
    summary = (d.groupBy(*keys, _B).agg(F.min(_row(order, cols)).alias("_first"))
               .withColumn("_carry", F.lead("_first").over(Window.partitionBy(*keys).orderBy(_B)))
               .select(*keys, _B, "_carry"))
    j = _attach(d, summary, keys)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    nxt = F.coalesce(F.lead(_row(order, cols)).over(w), F.col("_carry"))
    out = j.withColumn("_next", nxt)
    for i, c in enumerate(cols):
        out = out.withColumn(prefix + c, F.col("_next")[f"_v{i}"])
    return out.drop("_next", "_carry", _B)


def with_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict,
                      bucket: Column, descending: bool = False) -> DataFrame:
    """Add one running sum per ``{name: value column}`` in a single scan (see ``with_running_sum``)."""
    names = list(values)
    d = df
    for i, n in enumerate(names):
        d = d.withColumn(f"_val{i}", F.coalesce(values[n], F.lit(0)))
    d = _prepare(d, bucket, keys)
    border = F.desc(_B) if descending else F.asc(_B)
    bw = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.groupBy(*keys, _B).agg(*[F.sum(f"_val{i}").alias(f"_tot{i}") for i in range(len(names))])
    summary = summary.select(*keys, _B, *[F.coalesce(F.sum(f"_tot{i}").over(bw), F.lit(0)).alias(f"_c{i}")
                                          for i in range(len(names))])
    j = _attach(d, summary, keys)
    o = [F.desc(c) for c in order] if descending else [F.asc(c) for c in order]
    w = Window.partitionBy(*keys, _B).orderBy(*o).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, n in enumerate(names):
        j = j.withColumn(n, F.sum(f"_val{i}").over(w) + F.col(f"_c{i}"))
    return j.drop(*[f"_val{i}" for i in range(len(names))], *[f"_c{i}" for i in range(len(names))], _B)


def with_running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                     bucket: Column, name: str, descending: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    Nulls count as 0. With ``descending=True`` the sum runs from the end: over this
    row and all later ones.
    """
    return with_running_sums(df, keys, order, {name: value}, bucket, descending)


def with_filled(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                bucket: Column, prefix: str = "filled_", forward: bool = True, inclusive: bool = True,
                previous_prefix: str | None = None) -> DataFrame:
    """Add ``prefix + c``: the nearest non-null ``c`` per key.

    ``forward=True`` looks back (latest non-null at or before the row), ``forward=False``
    looks ahead (first non-null at or after it). ``inclusive=False`` skips the row itself.
    With ``previous_prefix`` (forward, inclusive fills only) the same scan also adds
    ``previous_prefix + c``: the filled value of the row before (the carried value at
    a bucket's first row).
    """
    d = _prepare(df, bucket, keys)
    aggs = []
    for i, c in enumerate(cols):
        tagged = F.when(F.col(c).isNotNull(), _row(order, [c]))
        aggs.append((F.max(tagged) if forward else F.min(tagged)).alias(f"_s{i}"))
    bw = Window.partitionBy(*keys).orderBy(F.asc(_B) if forward else F.desc(_B)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    summary = d.groupBy(*keys, _B).agg(*aggs)
    summary = summary.select(*keys, _B, *[F.last(F.col(f"_s{i}")["_v0"], ignorenulls=True).over(bw).alias(f"_c{i}")
                                          for i in range(len(cols))])
    j = _attach(d, summary, keys)
    o = [F.asc(c) for c in order] if forward else [F.desc(c) for c in order]
    w = Window.partitionBy(*keys, _B).orderBy(*o).rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow if inclusive else -1)
    out = j
    for i, c in enumerate(cols):
        out = out.withColumn(prefix + c, F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_c{i}")))
    if previous_prefix is not None:
        if not (forward and inclusive):
            raise ValueError("previous values come with forward, inclusive fills only")
        wl = Window.partitionBy(*keys, _B).orderBy(*o)
        first = F.lag(F.lit(1)).over(wl).isNull()
        for i, c in enumerate(cols):
            out = out.withColumn(previous_prefix + c,
                                 F.when(first, F.col(f"_c{i}")).otherwise(F.lag(prefix + c).over(wl)))
    return out.drop(*[f"_c{i}" for i in range(len(cols))], _B)


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                    name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of the row in its key's ``order``."""
    return with_running_sum(df, keys, order, F.lit(1).cast("bigint"), bucket, name)


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                     bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over the key's rows up to and including this one (nulls ignored)."""
    d = _prepare(df.withColumn("_val", value), bucket, keys)
    summary = (d.groupBy(*keys, _B).agg(F.max("_val").alias("_tot"))
               .withColumn("_carry", F.max("_tot").over(
                   Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, _B, "_carry"))
    j = _attach(d, summary, keys)
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (j.withColumn(name, F.greatest(F.max("_val").over(w), F.col("_carry")))
            .drop("_val", "_carry", _B))


def count_below(points: DataFrame, rows: DataFrame, keys: Sequence[str], at: str, value: str,
                name: str, point_id: Sequence[str], bucket_size: int = 1 << 20) -> DataFrame:
    """Add ``name`` to ``points``: how many ``rows`` of the same key have ``value`` < the point's ``at``.

    ``point_id`` columns identify a point uniquely. Points are merged into the
    rows' order and counted with one bucketed running sum, so the cost is one
    pass over the rows however many points there are; no point is ever paired
    with every row.
    """
    pid = F.struct(*[F.col(c) for c in point_id]).alias("_pid")
    marks = points.select(*keys, F.col(at).alias("_pos"), F.lit(0).alias("_kind"),
                          F.lit(0).cast("bigint").alias("_one"), pid)
    data = rows.select(*keys, F.col(value).alias("_pos"), F.lit(1).alias("_kind"), F.lit(1).cast("bigint").alias("_one"),
                       F.lit(None).cast(marks.schema["_pid"].dataType).alias("_pid"))
    both = marks.unionByName(data).where(F.col("_pos").isNotNull())
    counted = with_running_sum(both, keys, ["_pos", "_kind"], F.col("_one"),
                               offset_bucket(F.col("_pos"), bucket_size), "_cnt")
    found = (counted.where(F.col("_kind") == 0)
             .select(*[F.col("_pid")[c].alias(f"_p{i}") for i, c in enumerate(point_id)], F.col("_cnt").alias(name))
             .dropDuplicates([f"_p{i}" for i in range(len(point_id))]))
    cond = [points[c].eqNullSafe(found[f"_p{i}"]) for i, c in enumerate(point_id)]
    out = points.join(found, cond, "left").drop(*[f"_p{i}" for i in range(len(point_id))])
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint")))


def count_between(spans: DataFrame, rows: DataFrame, keys: Sequence[str], lo: str, hi: str, value: str,
                  name: str, span_id: Sequence[str], bucket_size: int = 1 << 20) -> DataFrame:
    """Add ``name`` to ``spans``: how many ``rows`` of the same key have ``lo <= value < hi``.

    Both boundaries of every span are counted in one pass over the rows.
    """
    ends = (spans.select(*keys, *[c for c in span_id if c not in keys], F.col(lo).alias("_at"),
                         F.lit(0).alias("_end"))
            .unionByName(spans.select(*keys, *[c for c in span_id if c not in keys], F.col(hi).alias("_at"),
                                      F.lit(1).alias("_end"))))
    counted = count_below(ends, rows, keys, "_at", value, "_below", [*span_id, "_end"], bucket_size)
    per_span = counted.groupBy(*span_id).agg(
        (F.sum(F.when(F.col("_end") == 1, F.col("_below")).otherwise(-F.col("_below")))).alias(name))
    out = spans.join(per_span.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(span_id)], name),
                     [spans[c] == F.col(f"_s{i}") for i, c in enumerate(span_id)], "left")
    return out.drop(*[f"_s{i}" for i in range(len(span_id))])
