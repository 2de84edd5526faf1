"""Digests of long ordered texts, taken while rows stream past."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(rows: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """``sha256`` (lowercase hexadecimal) of each key's texts, joined by ``separator`` in rising ``order``.

    The rows of a key pass one after the other, so a key with very many texts needs no more memory than others.
    Null texts count as empty, and null keys as one key.
    """
    placed = rows.select(*keys, order, F.coalesce(text, F.lit("")).cast("string").alias("text"))
    placed = placed.repartition(*keys).sortWithinPartitions(*keys, order)
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            named = zip(*(batch.column(i).to_pylist() for i in range(len(keys))))
            for key, piece in zip(named, batch.column("text").to_pylist()):
                if running is None or key != now:
                    if running is not None:
                        done.append((*now, running.hexdigest()))
                    now, running = key, sha256(piece.encode())
                else:
                    running.update(between + piece.encode())
            yield table_of(done, batch)
        if running is not None:
            yield table_of([(*now, running.hexdigest())], batch)

    def table_of(done: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * (len(keys) + 1)
        types = [like.schema.field(i).type for i in range(len(keys))] + [pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [*keys, "sha256"])

    types = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys]
    return placed.mapInArrow(digest, ", ".join([*types, "sha256 string"]))
