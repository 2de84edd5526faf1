"""Sums along linked lists that are spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplog.session import materialize

def _follow(nodes: np.ndarray, after: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Let each node skip all nodes that are here: the first node elsewhere, the sums on the way, and whether none here leads to it.

    ``after`` is -1 at a list's end.
    """
    order = np.argsort(nodes)
    known = nodes[order]
    at = np.minimum(np.searchsorted(known, after), max(len(nodes) - 1, 0))
    step = np.where(known[at] == after, order[at], -1) if len(nodes) else at
    head = np.ones(len(nodes), bool)
    head[step[step >= 0]] = False
    after, sums = after.copy(), sums.copy()
    while (moving := np.flatnonzero(step >= 0)).size:
        via = step[moving]
        sums[moving] += sums[via]
        after[moving] = after[via]
        step[moving] = step[via]
    return after, sums, head


def _shorten(links: DataFrame, values: list[str]) -> DataFrame:
    """Follow every list within each partition. ``head`` marks nodes that only other partitions lead to."""
    names = [c for c in links.columns if c != "head"]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sums = np.column_stack([table.column(c).to_numpy() for c in values])
        after, sums, head = _follow(table.column("node").to_numpy(), table.column("after").to_numpy(), sums)
        found = {"after": after, **{c: np.ascontiguousarray(sums[:, i]) for i, c in enumerate(values)}}
        columns = [pa.array(found[c]) if c in found else table.column(c) for c in names]
        yield from pa.table([*columns, pa.array(head)], [*names, "head"]).to_batches(max_chunksize=10_000)

    return links.select(names).mapInArrow(shorten, ", ".join([*(f"{c} bigint" for c in names), "head boolean"]))


def _skip(links: DataFrame, further: DataFrame, values: list[str]) -> DataFrame:
    """Let each link go on where ``further`` ends, which has a row for the nodes that links lead to."""
    ahead = further.select(F.col("node").alias("there"), F.col("after").alias("beyond"), *(F.col(v).alias(f"more_{v}") for v in values))
    # Links at their list's end lead nowhere. Keys of their own keep them from meeting in one task.
    goal = F.when(F.col("after") >= 0, F.col("after")).otherwise(-1 - F.col("node"))
    return links.join(ahead, goal == F.col("there"), "left").select(
        "node", F.coalesce("beyond", F.lit(-1)).alias("after"), *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values))


def _leap(links: DataFrame, values: list[str]) -> DataFrame:
    """Double every node's reach until all lists end."""
    while not links.filter("after >= 0").isEmpty():
        links = materialize(_skip(links, links, values))
    return links


def suffix_sums(links: DataFrame, values: list[str], place: list[str], part_rows: int = 1_000_000, last_links: int = 200_000) -> DataFrame:
    """For each node of linked lists, the sums of ``values`` from it to the end of its list.

    ``links`` has one row per ``node`` with the node ``after`` it (-1: none), both whole numbers of 0 or more, and the
    whole numbers ``place``. Nodes of near places meet in one task, so lists should mostly link such nodes: each task
    follows its own stretches, and only the nodes at which lists enter a task go on to the next level. One task follows
    the last ``last_links`` of them, which take some tens of megabytes. Where a level hardly shortens the lists, all
    nodes double their reach by joins instead, until they see the end.
    """
    count = links.count()
    tasks = max(2, -(-count // part_rows))
    short = materialize(_shorten(links.repartitionByRange(tasks, *place), values))
    heads = short.filter("head").drop("head")
    left = heads.count()
    if left <= last_links:
        rest = _shorten(heads.coalesce(1), values)
    elif left < 0.7 * count:
        rest = suffix_sums(heads, values, place, part_rows, last_links)
    else:
        rest = _leap(heads, values)
    return _skip(short, rest, values)
