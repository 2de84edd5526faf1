"""Keyed tables into which a stream merges one micro-batch after another.

The table keeps merged runs of micro-batches, laid out like a Fenwick tree: run ``n`` holds the last
``n & -n`` of the first ``n`` micro-batches. The first 13 (binary 1101) are thus in the runs 13, 12 and 8.
Readers open as many runs as ``n`` has binary ones, and a row is rewritten about once each time the
number of micro-batches doubles. Rows of one key are combined by aggregates for which the order of
merging makes no difference, such as a maximum or a sum.

A run is written by its own micro-batch alone and counts once it is whole, so that a repeated
micro-batch replaces its run and changes nothing else. A table belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession


def runs_up_to(batches: int) -> list[int]:
    """The runs that together hold the first ``batches`` micro-batches, latest first."""
    runs = []
    while batches > 0:
        runs.append(batches)
        batches -= batches & -batches
    return runs


@dataclass(frozen=True)
class MergedTable:
    """A table in ``folder`` with one row for each value of ``keys``; ``combined`` gives its other columns."""

    folder: str
    schema: str
    keys: Sequence[str]
    combined: Sequence[Column]

    def _read(self, spark: SparkSession, runs: list[int]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.folder}/run={run}" for run in runs))

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.combined)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch. Micro-batches are numbered from 0 without gaps, as Spark does."""
        run = batch_id + 1
        first = run - (run & -run)
        earlier = [r for r in runs_up_to(batch_id) if r > first]
        merged = self._combine(rows.unionByName(self._read(rows.sparkSession, earlier)) if earlier else rows)
        merged.write.mode("overwrite").parquet(f"{self.folder}/run={run}")

    def stored(self, spark: SparkSession, before: int) -> DataFrame:
        """Rows of the micro-batches ``before`` one, as stored: a key may have a row in each run."""
        return self._read(spark, runs_up_to(before))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table after the last whole micro-batch."""
        return self._combine(self.stored(spark, whole_runs(spark, self.folder)))


def whole_runs(spark: SparkSession, folder: str) -> int:
    """The number of the last run that was written to its end, 0 if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(path)]
    runs = sorted((int(name.removeprefix("run=")) for name in names if name.startswith("run=")), reverse=True)
    return next((run for run in runs if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run={run}/_SUCCESS"))), 0)
