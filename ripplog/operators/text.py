"""Word counting over log records: tokens, counts, the running changelog and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from .ordered import time_bucket, with_row_number


def tokenize(records: DataFrame, value: str = "value") -> DataFrame:
    """One row per token: source partition and offset, 1-based position in the line, word.

    Other columns of ``records`` (such as ``timestamp``) are carried along.
    """
    extra = [c for c in records.columns if c not in ("partition", "offset", value)]
    return (records
            .select("partition", "offset", *extra, F.posexplode(words(F.col(value))).alias("_pos", "word"))
            .select("partition", "offset", (F.col("_pos") + 1).cast("int").alias("position"), "word", *extra))


def word_count(tokens: DataFrame) -> DataFrame:
    """(word, count): tokens per distinct word. A partial count runs before the shuffle."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def count_changelog(tokens: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """The running count of each word after every occurrence, as decimal text.

    Tokens are ordered by record timestamp, partition, offset and position. The
    running count is a bucketed scan, so a very frequent word is counted in
    parallel over time buckets instead of in one task.
    """
    numbered = with_row_number(tokens, ["word"], ["timestamp", "partition", "offset", "position"],
                               time_bucket(F.col("timestamp"), bucket_seconds), "_n")
    return numbered.select("partition", "offset", "position", "word", F.col("_n").cast("string").alias("value"))


def approx_word_topk(tokens: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words with their estimated counts (fewer when there are fewer words).

    A frequent-items sketch tracks at most ``tracked`` words; counts are exact while
    there are no more distinct words than that.
    """
    found = tokens.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return (found.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count"))
            .orderBy(F.desc("est_count"), "word"))
