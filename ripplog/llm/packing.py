"""Best-fit packing of documents into sequences of several permitted lengths.

Documents longer than the longest sequence are cut into pieces, so that nothing is lost.
Pieces are dealt into groups by hash, and each group is packed in one task: from the longest
piece to the shortest, each goes to the open sequence that it fills best. If none has room, a
sequence is opened whose length costs least for what it can still hold. At the end every
sequence shrinks to the shortest permitted length that holds its contents.

Null lengths count as 0. Items without length are placed like others and take no room.
Equal lengths are packed in order of id and start, so that repeated runs give the same result.

``pack_documents`` says where everything goes; ``packed_sequences`` writes the sequences themselves.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class Lengths:
    """Permitted sequence lengths and what one sequence costs.

    A sequence of ``n`` positions costs ``fixed`` for its handling, 1 for each position,
    and ``n * n / attention`` for comparing positions with each other.
    """

    permitted: tuple[int, ...] = (1024, 2048, 4096, 8192, 16384)
    fixed: float = 256.0
    attention: float = 65536.0

    def cost(self, n: int) -> float:
        return self.fixed + n + n * n / self.attention

    def cheapest(self, first: int, to_come: int) -> int:
        """The length with the least cost per filled position, for a first piece and all that may follow."""
        fitting = [n for n in sorted(self.permitted) if n >= first]
        return min(fitting, key=lambda n: self.cost(n) / max(1, min(n, first + to_come)))

    def shrunk(self, used: int) -> int:
        return min(n for n in self.permitted if n >= used)


def pack(sizes: list[int], lengths: Lengths) -> tuple[list[int], list[int], list[int]]:
    """For sizes in falling order: the sequence and offset of each, and the final length of each sequence."""
    room: list[tuple[int, int]] = []  # free positions and number of each open sequence, sorted
    used: list[int] = []
    bins, offsets = [], []
    to_come = sum(sizes)
    for size in sizes:
        to_come -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free, chosen = lengths.cheapest(size, to_come), len(used)
            used.append(0)
        bins.append(chosen)
        offsets.append(used[chosen])
        used[chosen] += size
        if free > size:
            insort(room, (free - size, chosen))
    return bins, offsets, [lengths.shrunk(n) for n in used]


def pack_documents(docs: DataFrame, length: Column, id_col: str = "doc_id", lengths: Lengths = Lengths(), group_rows: int = 4_000) -> DataFrame:
    """Where each piece of each document goes.

    Returns the id, the piece's ``start`` and ``length`` in the document, its ``sequence_id``,
    its ``offset`` in the sequence, and the ``sequence_length``.
    """
    longest = max(lengths.permitted)
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("bigint").alias("size"))
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest).cast("bigint"))
    pieces = sized.select("id", "size", F.explode(starts).alias("start"))
    pieces = pieces.select("id", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("length"))
    groups = -(-docs.count() // group_rows) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("id", "start", "length"), F.lit(groups)))

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        bins, offsets, final = pack(table.column("length").to_pylist(), lengths)
        group = table.column("group")[0].as_py()
        sequence = pa.array((group << 32) + np.array(bins, np.int64))
        return pa.table({
            "id": table.column("id"), "start": table.column("start"), "length": table.column("length"), "sequence_id": sequence,
            "offset": pa.array(offsets, pa.int64()), "sequence_length": pa.array([final[b] for b in bins], pa.int64())})

    id_type = sized.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, start bigint, length bigint, sequence_id bigint, offset bigint, sequence_length bigint"
    return dealt.groupBy("group").applyInArrow(pack_group, schema).withColumnRenamed("id", id_col)


def packed_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lengths: Lengths = Lengths(), group_rows: int = 4_000) -> DataFrame:
    """Training sequences of whole documents and pieces, as UTF-8 bytes.

    Each row is one sequence: its ``sequence_id``, its permitted ``sequence_length``, its ``content``
    (at most that many bytes; the rest is padding) and the ``pieces`` that make it up, in order:
    ``row`` tells repeated and unnamed documents apart, ``start`` is the piece's first byte in its document.
    ``docs`` must be read from files, so that a repeated task numbers its rows alike. Null texts count as empty.
    """
    longest = max(lengths.permitted)
    raw = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.coalesce(text_col, F.lit("")).cast("binary").alias("bytes"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("bytes") - 1, F.lit(0)), F.lit(longest))
    pieces = raw.select("id", "row", "bytes", F.explode(starts).alias("start")).select(
        "id", "row", F.col("start").cast("bigint").alias("start"), F.substring("bytes", F.col("start") + 1, F.lit(longest)).alias("content"))
    groups = -(-docs.count() // group_rows) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))

    def fill(table: pa.Table) -> pa.Table:
        table = table.append_column("length", pc.binary_length(table.column("content")))
        table = table.sort_by([("length", "descending"), ("row", "ascending"), ("start", "ascending")])
        bins, _, final = pack(table.column("length").to_pylist(), lengths)
        members: list[list[int]] = [[] for _ in final]
        for at, chosen in enumerate(bins):
            members[chosen].append(at)
        contents = table.column("content").to_pylist()
        parts = table.select(["id", "row", "start", "length"]).to_pylist()
        group = table.column("group")[0].as_py()
        return pa.table({
            "sequence_id": pa.array([(group << 32) + i for i in range(len(final))], pa.int64()), "sequence_length": pa.array(final, pa.int64()),
            "pieces": pa.array([[parts[at] for at in those] for those in members], piece_type),
            "content": pa.array([b"".join(contents[at] for at in those) for those in members], pa.binary())})

    id_type = docs.schema[id_col].dataType
    piece_type = pa.list_(pa.struct([("id", to_arrow_type(id_type)), ("row", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))
    pieces_schema = f"array<struct<id: {id_type.simpleString()}, row: bigint, start: bigint, length: bigint>>"
    schema = f"sequence_id bigint, sequence_length bigint, pieces {pieces_schema}, content binary"
    return dealt.groupBy("group").applyInArrow(fill, schema)
