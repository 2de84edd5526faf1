"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on part of the
labelled rows, prunes it on the rest, removes what it covers and starts again.
The result is an ordered list of readable conditions that Spark evaluates as one
``CASE WHEN`` expression.

Null texts count as empty. An empty text has zero words and every share is 0.
Ties between candidate thresholds go to the first feature and the lowest threshold.
Without labelled rows of both kinds the list is empty and accepts every text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ripplog.llm.batches import use_small_batches

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
SYMBOLS = b"#*$%&|<>"
WINDOW = 3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + WINDOW - max(end, i)
            end = i + WINDOW
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    written = [line for line in lines if line.split()]
    return len(written) - len(set(written))


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text. Words are runs without ASCII white space."""
    raw = (text or "").encode()
    words = raw.split()
    codes = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(raw.count(symbol) for symbol in SYMBOLS),
        repeated_lines(raw),
        repeated_words(words),
        raw.count(b"\n") + 1,
        raw.count(b"!") + raw.count(b"?"),
        int(np.count_nonzero(codes - np.uint8(65) < 26)),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Word, symbol and repetition counts of each text, as a struct column."""
    columns = list(zip(*(statistics_of(text.as_py()) for text in texts))) or [[]] * len(STATISTICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], STATISTICS)


def features(stats: Column) -> dict[str, Column]:
    """The shares that rules compare with thresholds."""

    def share(part: str, whole: str) -> Column:
        return stats[part] / F.greatest(stats[whole], F.lit(1))

    return {
        "symbols_per_char": share("n_symbols", "word_chars"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "chars_per_word": share("word_chars", "n_words"),
        "marks_per_word": share("n_marks", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "words": stats["n_words"].cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: Column) -> Column:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, names: list[str], rows: np.ndarray) -> np.ndarray:
    inside = np.ones(len(rows), bool)
    for c in rule:
        values = rows[:, names.index(c.feature)]
        inside &= (values > c.threshold) if c.above else (values <= c.threshold)
    return inside


def _grow(names: list[str], rows: np.ndarray, bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < max_conditions and bad[inside].sum() < inside.sum():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best = (1e-9, None)
        for k, name in enumerate(names):
            values = rows[inside, k]
            cuts = np.unique(np.quantile(values, np.linspace(0, 1, 65)[:-1], method="lower"))
            order = np.argsort(values, kind="stable")
            below = np.searchsorted(values[order], cuts, side="right")
            bad_below = np.concatenate([[0], np.cumsum(bad[inside][order])])[below]
            for above, pp, total in ((True, p - bad_below, p + n - below), (False, bad_below, below)):
                gain = pp * (np.log2(np.maximum(pp, 1e-9) / np.maximum(total, 1)) - np.log2(p / (p + n)))
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    higher = values[values > cuts[i]]
                    middle = (cuts[i] + higher.min()) / 2 if len(higher) else cuts[i]
                    best = (gain[i], Condition(name, above, float(middle)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside = _covers(rule, names, rows)
    return rule


def _prune(rule: Rule, names: list[str], rows: np.ndarray, bad: np.ndarray) -> tuple[Rule, float, int]:
    """The shortest leading part of the rule with the best precision on unseen rows."""
    best: tuple[Rule, float, int] = ((), 0.0, 0)
    for length in range(1, len(rule) + 1):
        inside = _covers(rule[:length], names, rows)
        covered = int(inside.sum())
        precision = float(bad[inside].mean()) if covered else 0.0
        if precision > best[1]:
            best = (rule[:length], precision, covered)
    return best


def cover(
    names: list[str], rows: np.ndarray, bad: np.ndarray,
    min_precision: float = 0.97, min_covered: int = 3, max_rules: int = 16, max_conditions: int = 4,
) -> list[Rule]:
    """Rules that reject bad rows, in the order in which they were found.

    Every third row is kept for pruning. A rule is accepted if at least
    ``min_precision`` of the ``min_covered`` or more pruning rows it covers are bad.
    """
    rules: list[Rule] = []
    held = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules and bad[left & ~held].any():
        rule = _grow(names, rows[left & ~held], bad[left & ~held], max_conditions)
        rule, precision, covered = _prune(rule, names, rows[left & held], bad[left & held])
        if not rule or precision < min_precision or covered < min_covered:
            break
        rules.append(rule)
        left &= ~_covers(rule, names, rows)
    return rules


def learn_rules(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_labelled: int = 20_000,
) -> list[Rule]:
    """Learn the rules that reject texts labelled 0, from at most ``max_labelled`` labelled rows.

    The rows are those with the lowest hash of their id, so that every run takes the same.
    Their statistics, not their texts, reach Spark's driver. Texts that fail the base limits
    are rejected anyway and teach nothing.
    """
    use_small_batches(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    stats = F.col("stats")
    measured = wanted.select("id", "label", text_statistics("text").alias("stats"))
    # Failed texts leave after collection: Spark would move such a filter, and the statistics, before the join.
    table = measured.select("id", "label", fails_base_limits(stats).alias("failed"), *(c.alias(n) for n, c in features(stats).items())).toPandas()
    table = table[~table["failed"].astype(bool)].sort_values("id", kind="stable", ignore_index=True)
    names = list(table.columns[3:])
    return cover(names, table[names].to_numpy(float), (table["label"] == 0).to_numpy())


def accepted(stats: Column, rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects the text."""
    values = features(stats)
    decision = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.holds(values[condition.feature])
        decision = decision.when(holds, F.lit(False))
    return decision.otherwise(F.lit(True))


def fails_base_limits(stats: Column, min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Texts that are too short, or mostly repeat themselves, are rejected without any rule."""
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > max_repeated_percent * stats["n_words"])
