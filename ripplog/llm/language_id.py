"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, with word ends) in
order of frequency. A text gets the language whose profile lies at the least out-of-place
distance from its own: the sum of rank differences, where a missing n-gram counts as the
whole profile length.

Texts that are null or have no letter get ``und`` and score 0, and so does every text when
nothing was learned. Equal frequencies are ranked by the n-gram's code points, equal
distances go to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
PROFILE_SIZE = 400
CODE_BITS = 21


def letter_table() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def grams(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, each packed into one integer, and their counts."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    is_letter = letters[codes]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    after_letter = np.concatenate([[False], is_letter[:-1]])
    codes = np.where(is_letter, codes, 1)[is_letter | after_letter]  # 1 marks the end of a word
    codes = np.concatenate([[1], codes, [1]])
    pairs = codes[:-1] << CODE_BITS | codes[1:]
    triples = pairs[:-1] << CODE_BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes > 1], pairs, triples]), return_counts=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, summed over each batch."""
    letters = letter_table()
    for batch in batches:
        frame = batch.to_pandas()
        for lang, texts in frame.groupby("lang")["text"]:
            keys, counts = grams("\n".join(t for t in texts if t), letters)
            yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])


def learn_profiles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_per_language: int = 1_000,
) -> dict[str, list[int]]:
    """The ranked n-grams of each language, from at most ``max_per_language`` labelled texts of it.

    These are the texts with the lowest hash of their id. What reaches Spark's driver is one
    profile of fixed length for each language.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= max_per_language)
    sample = rows.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for row in ranked.filter(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def nearest(keys: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray, ranks: np.ndarray) -> tuple[int, float]:
    """The row of ``ranks`` at the least out-of-place distance, and its likeness from 0 to 1."""
    own = keys[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
    at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
    there = np.where(vocabulary[at] == own, ranks[:, at], -1)
    distance = np.where(there < 0, PROFILE_SIZE, abs(there - np.arange(len(own)))).sum(1)
    best = int(np.argmin(distance))
    return best, 1 - distance[best] / (PROFILE_SIZE * len(own))


def language(profiles: dict[str, list[int]]):
    """A column function that gives each text a struct of ``lang`` and ``score``."""
    names = sorted(profiles)
    vocabulary = np.unique(np.array([g for name in names for g in profiles[name]], np.int64))
    ranks = np.full((len(names), len(vocabulary)), -1)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(vocabulary, profiles[name])] = np.arange(len(profiles[name]))

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letters = letter_table()
        for texts in batches:
            found = []
            for text in texts:
                keys, counts = grams(text.as_py(), letters)
                best, score = nearest(keys, counts, vocabulary, ranks) if len(keys) and names else (None, 0.0)
                found.append((UNKNOWN if best is None else names[best], score))
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return predict
