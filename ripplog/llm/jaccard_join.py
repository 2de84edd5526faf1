"""Documents that share most of their word n-grams: an exact Jaccard join by rare-first prefixes.

A text's set holds the distinct n-grams of its words (with fewer words, all of them as one). Two texts link if
``threshold`` per cent of the union of their sets lie in both.

1. A table of hashed counters says how frequent n-grams are in the whole corpus. It has a fixed size, and errs only
   in the order of n-grams, never in a result.
2. Each set is ordered by rising frequency. Linked sets share an n-gram near their starts (their *prefixes*), so only
   these n-grams are shuffled. The shorter set of a pair needs a shorter prefix than the longer one.
3. Of two sets with a common prefix n-gram, the length filter compares their sizes, the positional filter what can
   still follow that n-gram, and the suffix filter parity bits: each n-gram flips one bit of its set, so two sets
   differ in at least as many n-grams as bits.
4. Pairs that pass are verified on their texts, each once.

Groups of near copies would give a pair for any two members. First each set is therefore verified only against the most
central one that it meets, then one pair for any two groups found so far, and in the end all pairs that are still
between groups. Pairs inside a group can't change it. Prefix n-grams of very many sets are compared in blocks.

Equal sets are one node, named by 64 bits of their contents. Null and empty texts have no n-grams and link with nothing,
not even each other. A null id never names a component; a row that reaches only null ids gets null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplog.llm.batches import use_small_batches
from ripplog.llm.components import components
from ripplog.session import fresh_dir, materialize

COUNTER_BITS, SLICE_BITS = 22, 14
PARITY_BITS = 1024
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2 to the 64, and their inverses."""
    inverse = pow(int(ODD), -1, 1 << 64)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, base, np.uint64))) for base in (int(ODD), inverse))


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit numbers so that every bit of the result depends on all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


#: A random number for each byte.
BYTES = spread(np.arange(1, 257, dtype=np.uint64) * ODD)


def ngram_hashes(text: str | None, size: int, block: int = 1 << 15) -> np.ndarray:
    """The sorted distinct hashes of a text's word n-grams. A to Z are lower-cased; words end at ASCII white space.

    The bytes of an n-gram are digits of one number. All n-grams of a block are read off a running sum over its bytes.
    """
    joined = np.frombuffer(b" ".join((text or "").encode().lower().split()), np.uint8)
    if not len(joined):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(joined == ord(" "))
    size = min(size, len(gaps) + 1)
    starts, ends = np.append(0, gaps + 1)[:len(gaps) + 2 - size], np.append(gaps, len(joined))[size - 1:]
    found = []
    for at in range(0, len(starts), block):
        first, last = starts[at:at + block], ends[at:at + block]
        digits = BYTES[joined[first[0]:last[-1]]]
        powers, inverses = _powers(1 << len(digits).bit_length())
        sums = np.append(np.uint64(0), np.cumsum(digits * powers[:len(digits)]))
        first, last = first - first[0], last - first[0]
        found.append((sums[last] - sums[first]) * inverses[first])
    hashes = np.sort(spread(np.concatenate(found)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _read_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each document's set size and node; its text only where this task meets the node first."""
    seen = set()
    for batch in batches:
        nodes, sizes, kept = [], [], []
        for text in batch.column("text").to_pylist():
            grams = ngram_hashes(text, size)
            node = int(spread(grams + ODD).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None
            nodes.append(node)
            sizes.append(len(grams))
            kept.append(text if len(grams) and node not in seen else None)
            seen.add(node)
        yield pa.record_batch([batch.column("id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(kept, pa.string())], ["id", "node", "n", "text"])


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """This task's counters, in compressed slices."""
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts[ngram_hashes(text, size) >> np.uint64(64 - COUNTER_BITS)] += 1
    slices = counts.reshape(-1, 1 << SLICE_BITS)
    used = np.flatnonzero(slices.any(1))
    packed = [pa.compress(slices[i].tobytes(), "zstd", asbytes=True) for i in used]
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], ["slice", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the slices of all tasks and keep the counts' magnitudes, in steps of a quarter of a doubling."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, packed in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(pa.decompress(packed.as_buffer(), 4 << SLICE_BITS, "zstd"), np.uint32)
            sums[at] = sums.get(at, 0) + counts.astype(np.int64)
    steps = [np.rint(4 * np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes() for total in sums.values()]
    yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array(steps, pa.binary())], ["slice", "steps"])


def frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the n-grams of each hashed counter are: one byte for each of the counters, whatever the corpus size."""
    slices = texts.mapInArrow(lambda batches: _count(batches, size), "slice bigint, counts binary").repartition("slice")
    table = np.zeros((1 << (COUNTER_BITS - SLICE_BITS), 1 << SLICE_BITS), np.uint8)
    for at, steps in slices.mapInArrow(_add, "slice bigint, steps binary").collect():
        table[at] = np.frombuffer(steps, np.uint8)
    return table.ravel()


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, threshold: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest n-grams of each set: as many as the longer set of a linked pair needs."""
    for batch in batches:
        grams, counts = [], []
        for text in batch.column("text").to_pylist():
            hashes = ngram_hashes(text, size)
            rank = table[hashes >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
            length = len(rank) + (-threshold * len(rank)) // 100 + 1
            grams.append(np.sort(np.partition(rank, length - 1)[:length]))
            counts.append(length)
        at = np.concatenate([np.arange(n) for n in counts]) if counts else np.zeros(0, np.int64)
        rows = np.repeat(np.arange(len(counts)), counts)
        yield pa.record_batch(
            [pa.array((np.concatenate(grams) if grams else np.zeros(0, np.uint64)).view(np.int64)), batch.column("node").take(pa.array(rows)),
             batch.column("n").take(pa.array(rows)), pa.array(at, pa.int64())], ["gram", "node", "n", "at"])


def may_link(n: Column, at: Column, other_n: Column, other_at: Column, threshold: int) -> Column:
    """The length and positional filters for two sets with a common n-gram at the given places."""
    needed = F.ceil(threshold * (n + other_n) / (100 + threshold))
    return (100 * F.least(n, other_n) >= threshold * F.greatest(n, other_n)) & (F.least(n - at, other_n - other_at) >= needed)


def shared_prefixes(texts: DataFrame, size: int, threshold: int) -> DataFrame:
    """Prefix n-grams that several sets have, with each such set and the most central one of them: the one with the fewest rarer n-grams."""
    table = frequencies(texts, size)
    grams = texts.mapInArrow(lambda batches: _prefixes(batches, size, threshold, table), "gram bigint, node bigint, n bigint, at bigint")
    ordered = Window.partitionBy("gram").orderBy("at", "node")
    all_of = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = grams.withColumn("place", F.row_number().over(ordered)).withColumn("center", F.first(F.struct("node", "n", "at")).over(all_of)) \
        .withColumn("sets", F.count("*").over(all_of))
    # The shorter set of a pair, or both if they are as long, has the n-gram in a prefix that suits two sets of its size.
    short = F.col("at") <= F.col("n") - F.ceil(2 * threshold * F.col("n") / (100 + threshold))
    met = met.withColumn("shortest", F.min(F.when(short, F.col("n"))).over(all_of))
    return met.filter((F.col("sets") > 1) & F.coalesce(short | (F.col("n") > F.col("shortest")), F.lit(False))).drop("shortest")


def _small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """Short rows that are already written: sent to all tasks if they are few, so that the other side stays where it is."""
    return F.broadcast(rows) if rows.count() <= most else rows


def verified(pairs: DataFrame, texts: DataFrame, size: int, threshold: int, crowd: int = 1_000) -> DataFrame:
    """The pairs ``(a, b)`` that link. Where many pairs have one ``b``, copies of its text go to several tasks."""

    @F.arrow_udf("boolean")
    def links(ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        hashes_of = lru_cache(maxsize=8)(lambda text: ngram_hashes(text, size))
        for one, other in zip(ones.to_pylist(), others.to_pylist()):
            a, b = hashes_of(one), hashes_of(other)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * both >= threshold * (len(a) + len(b) - both))
        return pa.array(found, pa.bool_())

    crowds = pairs.groupBy("b").agg(F.floor(F.count("*") / crowd).alias("parts")).filter("parts > 0")
    dealt = materialize(pairs.join(crowds, "b", "left").select("a", "b", F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(0)) + 1).alias("part")))
    wanted = materialize(dealt.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    texts = texts.join(_small(wanted), "node", "left_semi")
    centers = dealt.select("b", "part").distinct().join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
    both = dealt.join(texts.select(F.col("node").alias("a"), F.col("text").alias("one")), "a").join(centers, ["b", "part"])
    return both.filter(links("one", "other")).select("a", "b")


def _parity(size: int):
    @F.arrow_udf("binary")
    def parity(texts: pa.Array) -> pa.Array:
        return pa.array([
            np.packbits(np.bincount((ngram_hashes(text, size) % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()
            for text in texts.to_pylist()], pa.binary())

    return parity


def _compare(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Pairs from different groups that pass all filters.

    Rows arrive sorted by n-gram and pair of blocks. Those of one such key are compared with the next row, the one after
    it and so on, for all keys of a batch at once. The last key waits for the rest of its rows.
    """

    def pairs_of(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        node, n, at, root, block, low, high = (table.column(c).to_numpy() for c in ("node", "n", "at", "root", "block", "low", "high"))
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(node), -1)
        found, i, step = [np.zeros((0, 3), np.int64)], np.arange(len(node)), 0
        while len(i):
            step += 1
            i = i[i + step < ends[i]]
            j = i + step
            shorter, longer = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
            needed = -(-threshold * (shorter + longer) // (100 + threshold))
            fits = (root[i] != root[j]) & ((low[i] == high[i]) | (block[i] != block[j])) & (100 * shorter >= threshold * longer)
            fits &= np.minimum(n[i] - at[i], n[j] - at[j]) >= needed
            a, b, allowed = i[fits], j[fits], (shorter + longer - 2 * needed)[fits]
            differing = np.bitwise_count(bits[a] ^ bits[b]).sum(1, dtype=np.int64)
            near = differing <= allowed
            found.append(np.column_stack([a, b, differing])[near])
        a, b, differing = np.concatenate(found).T
        turned = node[a] < node[b]
        a, b = np.where(turned, b, a), np.where(turned, a, b)
        return pa.record_batch([pa.array(c) for c in (node[a], node[b], root[a], root[b], differing)], ["a", "b", "root_a", "root_b", "differing"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = held[-1].slice(held[-1].num_rows - 1) if held else batch.slice(0, 1)
        keys = np.column_stack([np.concatenate([part.column(c).to_numpy() for part in (last, batch)]) for c in ("gram", "low", "high")])
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1))
        if not len(edges):
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch.slice(0, edges[-1])])
        before = sum(part.num_rows for part in held)
        bounds = np.unique([0, *(edges + before)])
        yield pairs_of(table, np.repeat(bounds[1:], np.diff(bounds)))
        held = [batch.slice(edges[-1])]
    if held:
        table = pa.Table.from_batches(held)
        yield pairs_of(table, np.full(table.num_rows, table.num_rows))


def parities(nodes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The parity bits of each node's set."""
    wanted = materialize(nodes.select("node").distinct())
    return materialize(texts.join(_small(wanted), "node", "left_semi").select("node", _parity(size)("text").alias("bits")))


def near_centers(shared: DataFrame, bits: DataFrame, threshold: int) -> DataFrame:
    """Each set (a) with the central set (b) that it meets most often, if the filters let them link."""

    @F.arrow_udf("bigint")
    def differing(ones: pa.Array, others: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint64).reshape(len(side), -1) for side in (ones, others))
        return pa.array(np.bitwise_count(a ^ b).sum(1, dtype=np.int64))

    center = F.col("center")
    met = shared.filter(F.col("node") != center["node"]).filter(may_link(F.col("n"), F.col("at"), center["n"], center["at"], threshold))
    votes = met.groupBy(F.col("node").alias("a"), center["node"].alias("b")).agg(
        F.count("*").alias("votes"), F.first(F.col("n") + center["n"]).alias("sizes"))
    best = votes.groupBy("a").agg(F.max(F.struct("votes", "b", "sizes")).alias("best")).select("a", "best.b", "best.sizes")
    for end in ("a", "b"):
        best = best.join(bits.select(F.col("node").alias(end), F.col("bits").alias(f"bits_{end}")), end)
    allowed = F.col("sizes") - 2 * F.ceil(threshold * F.col("sizes") / (100 + threshold))
    return best.filter(differing("bits_a", "bits_b") <= allowed).select("a", "b")


def pairs_between_groups(shared: DataFrame, roots: DataFrame, bits: DataFrame, threshold: int, block: int = 2_000) -> DataFrame:
    """Candidate pairs (a, b) of sets in different groups, with their groups and in how many parity bits they differ."""
    labelled = shared.select("gram", "node", "n", "at", "place", "sets").join(_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = labelled.groupBy("gram").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least <> most").select("gram")
    rows = materialize(labelled.join(mixed, "gram", "left_semi"))
    own, last = F.floor((F.col("place") - 1) / block), F.floor((F.col("sets") - 1) / block)
    sent = rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), last))).join(_small(bits, 100_000), "node")
    sent = sent.select("gram", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "n", "at", "root", "block", "bits")
    keys = ["gram", "low", "high"]
    found = sent.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _compare(batches, threshold), "a bigint, b bigint, root_a bigint, root_b bigint, differing bigint")
    return found.distinct()


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, threshold: int = 85,
) -> DataFrame:
    """Each document's number of distinct n-grams (``n_shingles``) and the smallest id that links reach (``component_id``)."""
    spark = docs.sparkSession
    use_small_batches(spark)
    folder = fresh_dir(spark, "word-sets")
    id_type = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _read_sets(batches, size), f"id {id_type}, node bigint, n bigint, text string") \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    read = spark.read.parquet(folder)
    told = read.filter("text is not null")
    # Other tasks may have kept the same text. Only its first row stays.
    repeats = told.groupBy("node").agg(F.min("row").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    surplus = materialize(told.select("node", "row").join(repeats, "node").filter("row <> first").select("row"))
    texts = told.join(_small(surplus), "row", "left_anti").select("node", "n", "text")

    shared = materialize(shared_prefixes(texts, size, threshold))
    bits = parities(shared, texts, size)
    links = materialize(verified(near_centers(shared, bits, threshold), texts, size, threshold))
    roots = components(links)

    pairs = materialize(pairs_between_groups(shared, roots, bits, threshold))
    groups = [F.least("root_a", "root_b").alias("low"), F.greatest("root_a", "root_b").alias("high")]
    nearest = pairs.groupBy(*groups).agg(F.min(F.struct("differing", "a", "b")).alias("pair")).select("pair.a", "pair.b")
    links = materialize(links.union(verified(nearest, texts, size, threshold)))
    roots = components(links)

    left = pairs.select("a", "b")
    for end in ("a", "b"):
        left = left.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left")
    left = left.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    roots = components(links.union(verified(left, texts, size, threshold)))
    return _with_components(read.select("id", "node", "n"), roots, id_col)


def _with_components(read: DataFrame, roots: DataFrame, id_col: str, parts: int = 32) -> DataFrame:
    """Name each component by its smallest id. Large classes of equal texts are dealt to several tasks."""
    classes = read.filter("node is not null").groupBy("node").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
    placed = materialize(classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    firsts = placed.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("rows").alias("total")).filter("total > 1")
    named = placed.join(firsts, "root").select("node", "component_id", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    dealt = read.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.join(named, ["node", "part"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
