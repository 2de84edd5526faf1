"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed for each combination of the mixed attributes (source, language, topic).
Raking scales these sums until each attribute's shares meet their targets. Documents are then
drawn in proportion to their combination's scale, in one of two ways:

- repeating: the mixture has as many tokens as the corpus. Combinations that are to grow are kept
  whole and some or all of their documents count several times; those that are to shrink are
  sampled. How much of them stays does not depend on how scarce other values are.
- without repeats: the scarcest combination is kept whole and all others are sampled down to it,
  so that a single rare value can lower the rate of all others.

Null attribute values form the value ``unknown``, null token counts are 0. The draw is a hash of
the id, so that runs repeat; rows with equal ids are kept or dropped together. Rows with a null
id are drawn by their contents. Combinations without any tokens take no part in the raking and are
kept whole, unless given targets leave out one of their values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
Targets = dict[str, dict[str, float]]


def softened(shares: dict[str, float], exponent: float) -> dict[str, float]:
    """Target shares between the given ones (exponent 1) and equal ones (exponent 0)."""
    raised = {value: share ** exponent for value, share in shares.items() if share > 0}
    return {value: share / sum(raised.values()) for value, share in raised.items()}


def rake(tokens: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-9, max_rounds: int = 1_000) -> np.ndarray:
    """The factor of each combination by which its tokens meet the target shares of all attributes.

    ``values`` holds, for each attribute, the number of each combination's value.
    """
    weights = tokens / tokens.sum()
    for _ in range(max_rounds):
        off = 0.0
        for value, target in zip(values, targets):
            shares = np.bincount(value, weights, len(target))
            factor = np.divide(target, shares, out=np.ones_like(target), where=shares > 0)
            off = max(off, abs(shares - target).max())
            weights = weights * factor[value]
        if off < tolerance:
            break
    return np.divide(weights * tokens.sum(), tokens, out=np.zeros_like(weights), where=tokens > 0)


def _weighed(docs: DataFrame, attributes: dict[str, Column], tokens: Column) -> DataFrame:
    """The documents as one struct column, beside their attributes and token count."""
    return docs.select(
        F.struct("*").alias("row"), F.coalesce(tokens, F.lit(0)).cast("double").alias("tokens"),
        *(F.coalesce(value.cast("string"), F.lit(UNKNOWN)).alias(name) for name, value in attributes.items()))


def mix(
    docs: DataFrame, attributes: dict[str, Column], tokens: Column, id_col: str = "doc_id",
    exponent: float = 0.9, targets: Targets | None = None, seed: int = 0, repeat: bool = False,
) -> DataFrame:
    """Sampled rows as column ``row`` (a struct of all columns), with attributes, ``tokens``, ``probability`` and ``copies``.

    ``probability`` is that of being in the mixture at all. ``copies`` is how often the row counts
    there; it is 1 unless ``repeat`` is set.
    Attributes without given targets aim at their present shares, softened by ``exponent``.
    The sums of all combinations pass through Spark's driver; their number is that of
    attribute values found together, not that of documents.
    """
    names = list(attributes)
    weighed = _weighed(docs, attributes, tokens)
    cells = weighed.groupBy(*names).agg(F.sum("tokens").alias("tokens")).orderBy(*names).toPandas()
    if cells["tokens"].sum() > 0:
        values, aims = [], []
        barred = np.zeros(len(cells), bool)
        for name in names:
            codes, found = cells[name].factorize()
            shares = cells.groupby(name)["tokens"].sum() / cells["tokens"].sum()
            wanted = (targets or {}).get(name) or softened(shares.to_dict(), exponent)
            aim = np.array([wanted.get(value, 0.0) for value in found])
            if (targets or {}).get(name):
                barred |= aim[codes] == 0
            values.append(codes)
            aims.append(aim / aim.sum())
        factors = rake(cells["tokens"].to_numpy(float), values, aims)
        scaled = factors if repeat else factors / factors.max()
        cells["rate"] = np.where((cells["tokens"] == 0) & ~barred, 1.0, scaled)
    else:
        cells["rate"] = 1.0
    schema = ", ".join(f"`{name}` string" for name in names) + ", rate double"
    rates = docs.sparkSession.createDataFrame(cells[[*names, "rate"]].values.tolist(), schema)
    doc_id = F.col(f"row.`{id_col}`")
    hashed = F.when(doc_id.isNull(), F.xxhash64("row", F.lit(seed))).otherwise(F.xxhash64(doc_id, F.lit(seed)))
    draw = F.pmod(hashed, F.lit(1 << 40)) / float(1 << 40)
    copies = F.ceil(F.col("rate") - draw)  # the whole part of the rate, and one more as often as the rest of it says
    drawn = weighed.join(F.broadcast(rates), names).filter(draw < F.col("rate"))
    return drawn.select("row", "tokens", *names, F.least("rate", F.lit(1.0)).alias("probability"), copies.alias("copies"))


#: What marks a text's topic, checked in this order; other texts are prose.
TOPICS = {"tables": r" \| ", "licences": r"[Ll]icen[sc]ed under|[Cc]opyright", "accounts": r"[Pp]assword|token = |@[a-z]+\.[a-z]"}


def topic(text: Column) -> Column:
    """A coarse topic of a text by the first pattern of ``TOPICS`` that it contains."""
    found = F.when(text.isNull(), F.lit(UNKNOWN))
    for name, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), F.lit(name))
    return found.otherwise(F.lit("prose"))


def blank_separated_words(text: Column) -> Column:
    """A quick token count: blanks and line ends, plus one."""
    return F.length(text) - F.length(F.translate(text, " \n", "")) + 1
