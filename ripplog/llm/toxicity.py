"""Toxicity by weak supervision: many weak voters, a label model, and a linear classifier.

Voters are words, word beginnings and patterns that may point to abuse. Some come from a short
general lexicon, most are found among labelled texts. A generative model estimates how often
each voter fires in toxic and in other texts, and how strongly voters fire together beyond
that; voters that repeat each other share one voice. Its posteriors, not the labels, train a
logistic classifier over the voters.

Null and empty texts fire no voter and get the score of a text without any sign of abuse.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Common insults; a closing ``$`` asks for the whole word, otherwise its beginning is enough.
LEXICON = [
    "idiot", "moron$", "stupid", "dumb$", "loser", "trash$", "scum$", "clown$", "pathetic", "worthless", "disgusting",
    "imbécile", "minable", "ordure", "dégueulasse", "abschaum$", "wertlos", "dummkopf", "estúpid", "basura$", "patétic", "asqueros",
]
#: Frames of abuse rather than words: an insult to the reader, a masked swear word, a drawn-out shout.
PATTERNS = [r"\b(?:you|u) (?:are|r) (?:an? |all |such )", r"\b[^\W\d_]\*+[^\W\d_]+\b", r"([^\W\d_])\1{4}"]
WORDS = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(3, 9)
Voters = dict[str, int]


def _stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [word + "$"]


class Ballot(dict):
    """Which voters fire in a text; as a dictionary it remembers the voters of each word."""

    def __init__(self, voters: Voters):
        super().__init__()
        self.voters = voters
        self.patterns = [(re.compile(p), voters[p]) for p in PATTERNS if p in voters]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        self[word] = fired = tuple(self.voters[s] for s in _stems(word) if s in self.voters)
        return fired

    def fired(self, text: str | None) -> list[int]:
        lowered = (text or "").lower()
        votes = {vote for word in set(WORDS.findall(lowered)) for vote in self[word]}
        votes.update(vote for pattern, vote in self.patterns if pattern.search(lowered))
        return sorted(votes)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each stem occurs."""
    for batch in batches:
        texts, toxic = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            stems = {s for word in set(WORDS.findall((text or "").lower())) for s in _stems(word)}
            texts.update(stems)
            if label:
                toxic.update(stems)
        yield pa.record_batch(
            [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.int64()), pa.array([toxic[s] for s in texts], pa.int64())],
            ["stem", "texts", "toxic"])


def find_voters(sample: DataFrame, max_voters: int = 300, min_toxic: int = 5, min_precision: float = 0.9) -> Voters:
    """The lexicon, the patterns and the stems that most toxic texts of ``sample`` (text, label) share."""
    counted = sample.mapInArrow(_count_stems, "stem string, texts bigint, toxic bigint")
    counted = counted.groupBy("stem").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    telling = counted.filter((F.col("toxic") >= min_toxic) & (F.col("toxic") >= min_precision * F.col("texts")))
    # Of stems found in the same number of texts, such as a word's beginnings, the longest comes first.
    found = telling.orderBy(F.desc("toxic"), "texts", F.desc(F.length("stem")), "stem").limit(max_voters).select("stem").collect()
    return {name: i for i, name in enumerate(dict.fromkeys([*LEXICON, *PATTERNS, *(row["stem"] for row in found)]))}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, toxic_share: float, rounds: int = 50) -> np.ndarray:
    """The probability that each row of ``votes`` (0 or 1 for each voter) is toxic, without any labels.

    Expectation and maximisation start from the rows in which any voter that fires rarely does.
    A voter that does not fire abstains; that none fires counts as the vote of one more voter.
    A voter's weight falls with its correlation to other voters within each class.
    """
    votes = np.column_stack([votes, ~votes.any(1)])
    rare = votes.mean(0) <= max(toxic_share, 1 / max(len(votes), 1))
    rare[-1] = False
    posterior = np.where(votes[:, rare].any(1), 0.9, 0.01)
    for _ in range(rounds):
        rates = [(weight @ votes + 0.1) / (weight.sum() + 1) for weight in (posterior, 1 - posterior)]
        rest = votes - np.outer(posterior, rates[0]) - np.outer(1 - posterior, rates[1])
        spread = np.sqrt((rest ** 2).mean(0)) + 1e-9
        together = rest.T @ rest / len(votes) / np.outer(spread, spread)
        together = np.where(together > 0.5, together, 0)
        np.fill_diagonal(together, 1)
        voice = 1 / together.sum(1)
        evidence = votes @ (voice * np.log(rates[0] / rates[1]))
        renewed = _sigmoid(np.log(toxic_share / (1 - toxic_share)) + evidence)
        moved, posterior = abs(renewed - posterior).max(), renewed
        if moved < 1e-4:
            break
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, steps: int = 30, ridge: float = 0.1) -> np.ndarray:
    """Logistic weights, the intercept last, by Newton's method on probabilities as labels."""
    rows = np.column_stack([votes, np.ones(len(votes))])
    weights = np.zeros(rows.shape[1])
    penalty = np.append(np.full(votes.shape[1], ridge), 1e-6)
    for _ in range(steps):
        p = _sigmoid(rows @ weights)
        slope = rows.T @ (target - p) - penalty * weights
        curve = (rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights += change
        if abs(change).max() < 1e-6:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    weights: list[float]

    def score(self):
        """A column function that gives each text's probability of being toxic."""
        voters, weights = self.voters, np.array(self.weights)

        @F.arrow_udf(DoubleType())
        def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ballot = Ballot(voters)
            for texts in batches:
                sums = [weights[ballot.fired(text.as_py())].sum() for text in texts]
                yield pa.array(_sigmoid(np.array(sums, float) + weights[-1]), pa.float64())

        return toxic


def learn(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = 10_000,
) -> ToxicityModel:
    """Learn from at most ``max_labelled`` labelled rows, those with the lowest hash of their id.

    Only lists of fired voters reach Spark's driver, no texts. Without labelled texts of both
    kinds, the share of toxic texts is taken as one in ten; without any, every text scores 0.1.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")
    voters = find_voters(sample)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ballot = Ballot(voters)
        for batch in batches:
            fired = pa.array([ballot.fired(text) for text in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([fired, batch.column("label").cast(pa.int32())], ["fired", "label"])

    rows = sample.mapInArrow(vote, "fired array<int>, label int").collect()
    if not rows:
        return ToxicityModel(voters, [0.0] * len(voters) + [float(np.log(0.1 / 0.9))])
    votes = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        votes[i, row["fired"]] = 1
    share = float(np.mean([row["label"] for row in rows]))
    posterior = label_model(votes, share if 0 < share < 1 else 0.1)
    return ToxicityModel(voters, fit_linear(votes, posterior).tolist())
