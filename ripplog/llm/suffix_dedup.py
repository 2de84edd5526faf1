"""Removal of long byte strings that occur more than once, by a family of suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts anywhere else,
in the same document or another. Copies are judged on the input, so all of them go.

Documents are stored in batches. Each batch contributes a sparse suffix array: of all windows
of ``length`` bytes, those that share their least block hash (their *anchor*) form a run, and
the array holds one suffix for each run, ordered by the fingerprint of its anchor and then of
the run's whole text. The index is split into key ranges. In each range, the arrays of new
batches are merge-scanned against the levels that exist, and levels of equal size merge, so a
range with n batches has about log n levels.

Two equal windows always have equal anchors. There are thus three cases for a run:

- its anchor is found nowhere else: none of its windows repeats;
- its whole text is found elsewhere: all of its windows repeat;
- its anchor is found elsewhere in another text, as at the edges of a shared passage: one run for
  each such text sends its single windows through a second family, which finds the equal ones.

Each batch sends a suffix once, however often it occurs there, and gets back only what matched.
Copies therefore never meet in one task. Null texts count as empty; documents with a null id are
treated like others. Strings are compared by fingerprints within a key range: single
windows by 64 bits, whole runs by 40 bits beside those of their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from ripplog.llm.batches import use_small_batches
from ripplog.session import fresh_dir, materialize

BATCH_BYTES = 4_000_000
SLICE_BYTES = 500_000
RANGE_BYTES = 1_000_000
REPEATED, CONTESTED, FIRST = 1, 2, 4
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 28  # of a packed hash and place; also the longest text in bytes
TEXT_BITS = 40  # of a key: those of the run's whole text, below those of its anchor


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


class Rolling:
    """Fingerprints of any substring of a text, from running sums of its bytes' codes."""

    def __init__(self, capacity: int = 2 * SLICE_BYTES):
        self.codes = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
        self._grow(capacity)

    def _grow(self, n: int) -> None:
        for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 1 << 64))):
            factors = np.full(n + 1, base, np.uint64)
            factors[0] = 1
            setattr(self, name, np.cumprod(factors))

    def read(self, text: np.ndarray) -> None:
        if len(text) >= len(self.powers):
            self._grow(2 * len(text))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[text] * self.powers[:len(text)])])

    def prints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def all_prints(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


@dataclass
class Runs:
    """Windows of a slice of documents, gathered by anchor: those that start from ``first`` to ``last``."""

    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray
    ranges: np.ndarray


def find_runs(rolling: Rolling, bounds: np.ndarray, length: int) -> Runs:
    """The runs of all windows that lie within one document. ``bounds`` are the documents' edges in the slice."""
    n = len(rolling.sums) - 1 - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64))
    block = length // 2
    width = length - block + 1
    hashes = rolling.all_prints(block)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchors = (least[:n] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    for edge in bounds[1:-1]:
        anchors[max(0, edge - length + 1):edge] = -1
    starts = np.concatenate([[0], np.flatnonzero(np.diff(anchors)) + 1, [n]])
    # Windows of two documents can only follow each other directly where both are next to invalid ones.
    inside = anchors[starts[:-1]] >= 0
    first, last = starts[:-1][inside], starts[1:][inside] - 1
    at = anchors[first]
    own = hashes[at]
    whole = mixed(rolling.prints(first, last + length) + (at - first).astype(np.uint64) * np.uint64(BASE))
    low = np.uint64((1 << TEXT_BITS) - 1)
    return Runs(first, last, own & ~low | whole & low, own & low)


class Levels:
    """The suffix arrays of one key range. Arrays of equal size merge, so that few remain."""

    def __init__(self):
        self.levels: list[list[np.ndarray]] = []

    @staticmethod
    def _scan(keys: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, how many of ``others`` equal it, and whether its anchor is there in another text."""
        equal = np.searchsorted(others, keys, "right") - np.searchsorted(others, keys, "left")
        anchors, theirs = keys >> np.uint64(TEXT_BITS), others >> np.uint64(TEXT_BITS)
        near = np.searchsorted(theirs, anchors, "right") - np.searchsorted(theirs, anchors, "left")
        return equal, near > equal

    def add(self, keys: np.ndarray, found: np.ndarray, batch: np.ndarray) -> None:
        """Scan new batches' sorted keys against each other and all levels, marking matches on both sides."""
        equal, contested = self._scan(keys, keys)
        first = np.searchsorted(keys, keys, "left") == np.arange(len(keys))
        found = found | (equal > 1) * np.uint8(REPEATED) | contested * np.uint8(CONTESTED) | first * np.uint8(FIRST)
        for level in self.levels:
            equal, contested = self._scan(keys, level[0])
            found |= (equal > 0) * np.uint8(REPEATED) | contested * np.uint8(CONTESTED)
            found[equal > 0] &= np.uint8(255 - FIRST)
            equal, contested = self._scan(level[0], keys)
            level[1] |= (equal > 0) * np.uint8(REPEATED) | contested * np.uint8(CONTESTED)
        level = [keys, found, batch]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            both = [np.concatenate(pair) for pair in zip(self.levels.pop(), level)]
            order = np.argsort(both[0], kind="stable")
            level = [column[order] for column in both]
        self.levels.append(level)

    def matched(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each batch, its keys that were found elsewhere and how."""
        if not self.levels:
            return
        keys, found, batch = (np.concatenate(column) for column in zip(*self.levels))
        hit = np.flatnonzero(found & np.uint8(REPEATED | CONTESTED))
        hit = hit[np.argsort(batch[hit], kind="stable")]
        for part in np.split(hit, np.flatnonzero(np.diff(batch[hit])) + 1):
            if len(part):
                yield int(batch[part[0]]), keys[part], found[part]


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in compressed batches of about ``BATCH_BYTES``, each with a number of its own."""
    number = TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for arrived in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(arrived.column(1)), 0).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1).tolist(), arrived.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                sink = pa.BufferOutputStream()
                part = pa.record_batch([pa.concat_arrays([c.slice(start, end - start)]) for c in arrived.columns], ["id", "text"])
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                yield pa.record_batch([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["batch", "docs"])
                number += 1


def _slices(docs: bytes) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, joined bytes and edges of a stored batch's documents, in slices that fit a processor's cache."""
    table = pa.ipc.open_stream(docs).read_all()
    ids = table.column("id").combine_chunks()
    texts = [(text or "").encode() for text in table.column("text").to_pylist()]
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts) - 1:
            part = texts[start:i + 1]
            yield ids.slice(start, len(part)), np.frombuffer(b"".join(part), np.uint8), np.cumsum([0, *map(len, part)])
            start, size = i + 1, 0


def _keys_by_range(keys: np.ndarray, ranges: np.ndarray, n_ranges: int, batch: int) -> pa.RecordBatch:
    """The distinct keys of a batch, packed by key range and marked if they occur more than once in it."""
    keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
    ranges = (ranges[at] % np.uint64(n_ranges)).astype(np.int64)
    order = np.argsort(ranges, kind="stable")
    edges = np.flatnonzero(np.diff(ranges[order])) + 1
    parts = [part for part in np.split(order, edges) if len(part)]
    found = (counts > 1).astype(np.uint8) * np.uint8(REPEATED)
    return pa.record_batch(
        [pa.array([int(ranges[part[0]]) for part in parts], pa.int64()), pa.array([batch] * len(parts), pa.int64()),
         pa.array([keys[part].tobytes() for part in parts], pa.binary()), pa.array([found[part].tobytes() for part in parts], pa.binary())],
        ["range", "batch", "keys", "found"])


class Matches:
    """Keys of one batch that were found elsewhere, and how."""

    def __init__(self, parts: list[dict] | None):
        parts = parts or []
        keys = np.frombuffer(b"".join(p["keys"] for p in parts), np.uint64)
        order = np.argsort(keys)
        self.keys, self.found = keys[order], np.frombuffer(b"".join(p["found"] for p in parts), np.uint8)[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.uint8)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.found[at], 0).astype(np.uint8)


def _each(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to its end, included."""
    sizes = ends - starts + 1
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(sizes) else starts


def _index(keyed: DataFrame) -> DataFrame:
    """Run every key range's family over its batches, and return to each batch what matched."""

    def matches_of(levels: Levels) -> pa.RecordBatch:
        rows = list(levels.matched())
        return pa.record_batch(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
             pa.array([r[2].tobytes() for r in rows], pa.binary())], ["batch", "keys", "found"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key range; one range is held at a time."""
        levels, current = Levels(), None
        for arrived in batches:
            of, batch = (arrived.column(i).to_numpy() for i in (0, 1))
            packed, marks = arrived.column(2).to_pylist(), arrived.column(3).to_pylist()
            edges = [0, *(np.flatnonzero(np.diff(of)) + 1).tolist(), len(of)]
            for start, end in zip(edges, edges[1:]):
                if start < end:
                    if of[start] != current:
                        yield matches_of(levels)
                        levels, current = Levels(), of[start]
                    keys = np.frombuffer(b"".join(packed[start:end]), np.uint64)
                    found = np.frombuffer(b"".join(marks[start:end]), np.uint8)
                    owners = np.repeat(batch[start:end], [len(m) for m in marks[start:end]])
                    order = np.argsort(keys, kind="stable")
                    levels.add(keys[order], found[order], owners[order])
        yield matches_of(levels)

    dealt = keyed.repartition("range").sortWithinPartitions("range", "batch")
    matched = dealt.mapInArrow(scan, "batch bigint, keys binary, found binary")
    return matched.groupBy("batch").agg(F.collect_list(F.struct("keys", "found")).alias("parts"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, as_text: bool = False,
) -> DataFrame:
    """Each document's id, ``n_bytes``, removed ``spans`` and the remaining bytes as ``kept``.

    A span is a maximal run of removed bytes, with its ``start`` and ``size``. The stored batches
    stay in the shared folder of the session, from which the result is read. ``id_col`` may be a
    struct of several columns that are to stay with the text. With ``as_text``, ``kept`` is a string
    without the parts of characters that a cut has split.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    folder = fresh_dir(spark, "text-batches")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_store, "batch bigint, docs binary").write.parquet(folder)
    stored = spark.read.schema("batch bigint, docs binary").parquet(folder)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(2_048, size // RANGE_BYTES)
    keyed_schema = "range bigint, batch bigint, keys binary, found binary"

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for arrived in batches:
            for batch, packed in zip(arrived.column(0).to_pylist(), arrived.column(1)):
                runs = []
                for _, text, bounds in _slices(packed.as_py()):
                    rolling.read(text)
                    runs.append(find_runs(rolling, bounds, length))
                yield _keys_by_range(np.concatenate([r.keys for r in runs]), np.concatenate([r.ranges for r in runs]), n_ranges, batch)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for arrived in batches:
            for batch, packed, parts in zip(arrived.column(0).to_pylist(), arrived.column(1), arrived.column(2).to_pylist()):
                matches, windows, sent = Matches(parts), [np.zeros(0, np.uint64)], np.zeros(0, np.uint64)
                for _, text, bounds in _slices(packed.as_py()):
                    rolling.read(text)
                    runs = find_runs(rolling, bounds, length)
                    found = matches.of(runs.keys)
                    wanted = np.flatnonzero((found & CONTESTED > 0) & (found & FIRST > 0) & ~np.isin(runs.keys, sent))
                    wanted = wanted[np.unique(runs.keys[wanted], return_index=True)[1]]
                    sent = np.concatenate([sent, runs.keys[wanted]])
                    starts = _each(runs.first[wanted], runs.last[wanted])
                    windows.append(rolling.prints(starts, starts + length))
                keys = np.concatenate(windows)
                yield _keys_by_range(keys, mixed(keys), n_ranges, batch)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for arrived in batches:
            for packed, parts, window_parts in zip(arrived.column(0), arrived.column(1).to_pylist(), arrived.column(2).to_pylist()):
                matches, equal = Matches(parts), Matches(window_parts)
                for ids, text, bounds in _slices(packed.as_py()):
                    rolling.read(text)
                    runs = find_runs(rolling, bounds, length)
                    found = matches.of(runs.keys)
                    whole = found & REPEATED > 0
                    edge = ~whole & (found & CONTESTED > 0)
                    starts = _each(runs.first[edge], runs.last[edge])
                    starts = starts[equal.of(rolling.prints(starts, starts + length)) & REPEATED > 0]
                    first, last = (np.concatenate([ends[whole], starts]) for ends in (runs.first, runs.last))
                    yield _documents(ids, text, bounds, first, last + length, as_text)

    runs = materialize(_index(stored.mapInArrow(send_runs, keyed_schema)))
    with_runs = stored.join(runs, "batch", "left").select("batch", "docs", "parts")
    windows = _index(with_runs.mapInArrow(send_windows, keyed_schema)).withColumnRenamed("parts", "window_parts")
    found = with_runs.join(windows, "batch", "left").select("docs", "parts", "window_parts")
    span = StructType([StructField("start", LongType()), StructField("size", LongType())])
    schema = StructType([
        StructField("id", rows.schema["id"].dataType), StructField("n_bytes", LongType()),
        StructField("spans", ArrayType(span)), StructField("kept", StringType() if as_text else BinaryType())])
    return found.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def _documents(ids: pa.Array, text: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, as_text: bool) -> pa.RecordBatch:
    """Cut the intervals from ``starts`` to ``ends`` out of the documents of a slice."""
    steps = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
    removed = np.cumsum(steps[:-1]) > 0
    spans, kept = [], []
    for start, end in zip(bounds[:-1], bounds[1:]):
        gone = removed[start:end]
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "size": int(b - a)} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(text[start:end][~gone].tobytes())
        else:
            spans.append([])
            kept.append(text[start:end].tobytes())
    remaining = pa.array([b.decode(errors="ignore") for b in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))
    return pa.record_batch(
        [ids, pa.array(np.diff(bounds)), pa.array(spans, span_type), remaining], ["id", "n_bytes", "spans", "kept"])
