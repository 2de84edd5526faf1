"""SimHash near-duplicates by anchor-point covering.

A fingerprint has 64 bits, cut into pieces of at most 23 bits. Two fingerprints that differ
in ``d`` bits differ in at most ``d // pieces`` bits of one piece. The code words of the binary
Golay code are anchors for a piece: every 23-bit word lies within 3 bits of exactly one of them.
A fingerprint is sent to every anchor within 3 bits plus the piece's threshold. Of two near
fingerprints, each then meets the other at the other's own anchor, and is compared there in full.

Documents with equal fingerprints are one node, however many they are. An anchor reports a
spanning forest of what it links, not the pairs.

Null texts count as empty. Texts without words have fingerprint zero and are linked like any
other. Rows with a null id get a null component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ripplog.llm.batches import use_small_batches
from ripplog.llm.components import components
from ripplog.session import materialize

PIECES = ((0, 21), (21, 21), (42, 22))
CODE_BITS, CODE_RADIUS = 23, 3
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code.
GENERATOR = 0b101011100011
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit integer: the majority of its shingles' hash bits.

    A to Z are lower-cased and words are runs without ASCII white space. Repeated shingles
    count repeatedly; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = np.ascontiguousarray(hashes[part:part + (1 << 16)])
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(shingle: int = 4):
    """A column function that gives each text's SimHash over word shingles."""

    @F.arrow_udf(LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(text.as_py(), shingle) for text in texts], pa.int64())

    return simhash


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words modulo the generator; code words have remainder zero."""
    left = words.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        left = np.where(left >> bit & 1, left ^ (GENERATOR << (bit - 11)), left)
    return left


def anchor_steps(reach: int) -> list[np.ndarray]:
    """For each of the 2,048 remainders, the bit changes of at most ``reach`` bits that lead to an anchor."""
    changes = np.array([sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(CODE_BITS), n)])
    of = _syndromes(changes)
    order = np.argsort(of, kind="stable")
    return np.split(changes[order], np.cumsum(np.bincount(of, minlength=1 << 11))[:-1])


def _send(batches: Iterator[pa.RecordBatch], steps: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each fingerprint and anchor in reach."""
    sizes = np.array([len(s) for s in steps])
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        for piece, (start, width) in enumerate(PIECES):
            words = prints.view(np.uint64) >> np.uint64(start) & np.uint64((1 << width) - 1)
            words = words.astype(np.int64)
            remainders = _syndromes(words)
            copies = np.repeat(np.arange(len(prints)), sizes[remainders])
            anchors = words[copies] ^ np.concatenate([steps[r] for r in remainders] or [np.zeros(0, np.int64)])
            yield pa.record_batch([pa.array(anchors * len(PIECES) + piece), pa.array(prints[copies])], ["anchor", "print"])


def spanning_links(prints: np.ndarray, distance: int, block: int = 256) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``distance`` bits of each other, as a forest.

    Most fingerprints are near no other, so blocks of comparisons first find those that are;
    a search then visits each of these once.
    """
    prints = prints.view(np.uint64)
    near = np.zeros(len(prints), bool)
    for at in range(0, len(prints), block):
        close = np.bitwise_count(prints[at:at + block, None] ^ prints[None, :]) <= distance
        near[at:at + block] = close.sum(1) > 1
    left, links = prints[near], []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            node = waiting.pop()
            close = np.bitwise_count(left ^ node) <= distance
            if close.any():
                found = left[close]
                links += [(int(node), int(other)) for other in found]
                waiting += list(found)
                left = left[~close]
    return links


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor. Rows arrive sorted by anchor; one anchor is held at a time."""

    def links_of(groups: list[np.ndarray]) -> pa.RecordBatch:
        found = [link for prints in groups for link in spanning_links(prints, distance)]
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    held: list[np.ndarray] = []
    anchor = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        edges = np.flatnonzero(np.diff(anchors)) + 1
        groups = np.split(prints, edges)
        if anchors[0] == anchor:
            held.append(groups.pop(0))
        if len(groups):
            whole = [np.concatenate(held)] if held else []
            held = [groups.pop()]
            yield links_of(whole + groups)
        anchor = anchors[-1]
    if held:
        yield links_of([np.concatenate(held)])


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints in column ``print`` at ``distance`` bits or fewer."""
    if distance >= 3 * len(PIECES):
        raise ValueError("the anchors are laid out for distances below 9 bits")
    steps = anchor_steps(CODE_RADIUS + distance // len(PIECES))
    sent = prints.mapInArrow(lambda batches: _send(batches, steps), "anchor bigint, print bigint")
    met = sent.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(lambda batches: _compare(batches, distance), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4,
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    The component is the smallest id that links of at most ``distance`` bits reach, the document included.
    """
    use_small_batches(docs.sparkSession)
    printed = materialize(docs.select(F.col(id_col).alias("id"), fingerprint(shingle)(text_col).alias("print")))
    nodes = printed.groupBy("print").agg(F.min("id").alias("first"))
    roots = components(near_fingerprints(nodes.select("print"), distance)).withColumnRenamed("node", "print")
    linked = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = linked.join(firsts, "root").select("print", "component_id")
    return printed.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
