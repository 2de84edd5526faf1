"""Document fingerprints by consistent weighted sampling.

A document is its words, weighted by how often they occur. For each of several independent
samples, every word draws gamma-distributed numbers from its own hash, and the word with the
least resulting value is the sample. Two documents agree on a sample with a probability equal
to their generalised Jaccard likeness: the sum of the smaller weights over that of the larger.

Everything is a Spark expression over exploded words. Grouping keys come first in each step,
so rows that already lie together by one of the keys are not shuffled again.

Null texts count as empty. Empty texts have one empty word and thus equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIFORM_BITS = 21


def _uniforms(word: Column, sample: int) -> list[Column]:
    """Six numbers strictly between 0 and 1, from two hashes of a word for this sample."""
    scale = 1 << UNIFORM_BITS
    hashes = [F.xxhash64(word, F.lit(2 * sample + i)) for i in (0, 1)]
    return [
        (F.shiftrightunsigned(h, part * UNIFORM_BITS).bitwiseAND(scale - 1) + 0.5) / float(scale)
        for h in hashes for part in range(3)
    ]


def _draw(word: Column, log_weight: Column, sample: int) -> Column:
    """The logarithm of a word's value in one sample. It depends on the word and on its rounded weight."""
    a, b, offset, c, d, _ = _uniforms(word, sample)
    step = -F.ln(a * b)  # gamma distributed with shape 2, as is -ln(c * d)
    level = F.floor(log_weight / step + offset)
    return F.ln(-F.ln(c * d)) - step * (level + 1 - offset)


def signatures(docs: DataFrame, keys: list[str], text_col: str = "text", samples: int = 32) -> DataFrame:
    """``keys`` and ``signature``, an array of one value for each sample.

    Rows with equal keys count as one document.
    """
    words = F.split(F.translate(F.lower(F.coalesce(F.col(text_col), F.lit(""))), "\n\t\r", "   "), " ")
    exploded = docs.select(*keys, F.explode(words).alias("_word")).select(*keys, F.xxhash64("_word").alias("_word"))
    weighted = exploded.groupBy(*keys, "_word").agg(F.count("*").alias("_count"))
    logs = weighted.select(*keys, "_word", F.ln(F.col("_count").cast("double")).alias("_log"))
    least = [F.min(_draw(F.col("_word"), F.col("_log"), i)).alias(f"_s{i}") for i in range(samples)]
    drawn = logs.groupBy(*keys).agg(*least)
    return drawn.select(*keys, F.array(*(f"_s{i}" for i in range(samples))).alias("signature"))


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two signatures agree, an estimate of generalised Jaccard likeness."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def digest(signature: Column) -> Column:
    """A signature as a string of eight hexadecimal digits for each sample."""
    return F.array_join(
        F.transform(signature, lambda v: F.lower(F.lpad(F.hex(F.xxhash64(v).bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")
