"""Quality rules: a decision list over text statistics, learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds.  It grows on two
thirds of the labelled rows by the condition with the best information gain,
until it covers no clean document, and is pruned on the other third from the
end.  The rows it covers are set aside and the next rule is learned from the
rest.  The list is emitted as one Spark conditional expression, so it can be
read, reviewed and run without any model.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

SPACE = b" \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbol_share", "dup_line_share", "repeat_share", "mean_word", "upper_share", "digit_share", "mark_share",
          "distinct_share")
FEATURES = ("n_words", *SHARES)


def count_text(text: str | None) -> tuple:
    """The values of ``COUNTS`` and ``SHARES`` for a whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    word_chars = len(text) - count(SPACE)
    symbols = count(b"#*$%&|<>")
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    dup_lines = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    found, repeat_words = Counter(windows), 0
    if len(found) < len(windows):
        until = 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeat_words += at + 3 - max(at, until)
                until = at + 3
    n, chars = max(len(words), 1), max(word_chars, 1)
    return (len(words), word_chars, symbols, dup_lines, repeat_words,
            symbols / n, dup_lines / max(len(lines), 1), repeat_words / n, word_chars / n,
            count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / chars, count(b"0123456789") / chars, count(b".,;:!?") / n,
            len(set(words)) / n)


def text_statistics(text: str | Column) -> Column:
    """A struct of the ``COUNTS`` and ``SHARES`` of a text column."""
    kind = StructType()
    for name in COUNTS:
        kind = kind.add(name, LongType())
    for name in SHARES:
        kind = kind.add(name, DoubleType())

    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(value) for value in texts], columns=[*COUNTS, *SHARES])

    # declared non-deterministic so that a filter on it doesn't count the texts twice
    return F.pandas_udf(counted, kind).asNondeterministic()(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] >= self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self, statistics: Column) -> Column:
        value = statistics[self.feature]
        return value >= self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return np.logical_and.reduce([c.covers(values) for c in rule]) if rule else np.ones(size, bool)


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold with the highest gain: bad rows kept times the rise of their log share."""
    best, chosen = 1e-9, None
    for feature, column in values.items():
        order = np.argsort(column, kind="stable")
        ordered, marks = column[order], bad[order]
        for above in (False, True):
            if above:
                ordered, marks = ordered[::-1], marks[::-1]
            hits, sizes = np.cumsum(marks), np.arange(1, len(marks) + 1)
            ends = np.flatnonzero(ordered[1:] != ordered[:-1])  # equal values stay together
            if len(ends):
                gain = hits[ends] * (np.log2(np.maximum(hits[ends], 1e-9) / sizes[ends]) - np.log2(hits[-1] / len(marks)))
                at = int(np.argmax(gain))
                if gain[at] > best:
                    middle = (ordered[ends[at]] + ordered[ends[at] + 1]) / 2
                    best, chosen = gain[at], Condition(feature, above, float(middle))
    return chosen


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 16,
                most_conditions: int = 6) -> list[Rule]:
    """Ordered rules for ``bad`` rows; each is right for ``precision`` of what it covers in rows it didn't grow on."""
    rules, left = [], np.ones(len(bad), bool)
    test = np.arange(len(bad)) % 3 == 2
    while len(rules) < most_rules and (left & ~test & bad).any():
        rule: Rule = ()
        inside = left & ~test
        while len(rule) < most_conditions and (inside & ~bad).any():
            condition = _best_condition({k: v[inside] for k, v in values.items()}, bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.covers(values)

        def score(candidate: Rule) -> float:
            covered = _covered(candidate, values, len(bad)) & left & test
            return (2 * (covered & bad).sum() - covered.sum()) / max(covered.sum(), 1)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=score, default=())
        if not rule or score(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~_covered(rule, values, len(bad))
    return rules


def rule_number(rules: list[Rule], statistics: Column) -> Column:
    """The number (from 1) of the first rule that holds, null if none does."""
    found = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        holds = rule[0].column(statistics)
        for condition in rule[1:]:
            holds &= condition.column(statistics)
        found = found.when(holds, number)
    return found


def base_failed(statistics: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    return (statistics["n_words"] < 50) | (100 * statistics["n_repeat_words"] > 50 * statistics["n_words"])


def fit_quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                      label: str = "quality", sample_rows: int = 20_000) -> list[Rule]:
    """Learn which statistics mark documents labelled 0 rather than 1, among those that pass the base test.

    Fits on at most ``sample_rows`` labelled documents, those with the lowest
    hashes of their keys.  Without labels, or with one kind only, there are no
    rules.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("labelled")).agg(F.min(label).alias("is_good"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_rows))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = (texts.join(F.broadcast(sample), F.col("key") == F.col("labelled"))  # bounded by sample_rows
            .select("key", "is_good", text_statistics("text").alias("found"))
            .where(~base_failed(F.col("found"))).select("key", "is_good", "found.*").toPandas())
    rows = rows.drop_duplicates("key").sort_values("key").sample(frac=1, random_state=7)
    return learn_rules({name: rows[name].to_numpy(float) for name in FEATURES}, rows["is_good"].to_numpy() == 0)


def apply_quality_rules(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add a struct ``quality``: the statistics, ``base_failed``, ``rule`` and ``kept``.

    ``rule`` is the first learned rule that holds.  A document is kept if it
    passes the base test and no rule holds.  A null text counts as empty.
    An input column named ``quality`` is replaced.
    """
    found = docs.withColumn("quality", text_statistics(text))
    failed = base_failed(F.col("quality"))
    rule = rule_number(rules, F.col("quality"))
    return found.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), rule.alias("rule"),
                                                (~failed & rule.isNull()).alias("kept")))
