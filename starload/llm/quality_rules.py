"""Quality rules learned as a decision list.

Statistics of labelled documents teach an ordered list of rules, each a
conjunction of thresholds that marks low-quality text.  Sequential covering
finds them one at a time: a rule grows by the threshold with the best
information gain, is pruned on rows that it hasn't seen, and takes the rows it
covers out of the search for the next.  The finished list is a Spark
conditional expression that anyone can read and edit.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from string import ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

WINDOW = 8                # words of a window whose repetition counts
SYMBOLS = b"#*$%&|<>"
TRAINING_ROWS = 20_000    # labelled documents that teach the rules, at most
THRESHOLDS = 32           # candidate thresholds of a statistic
MAX_CONDITIONS = 4
MAX_RULES = 16
MIN_PRECISION = 0.9       # of a rule, on the rows that prune it

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_capitals", "n_digits", "n_stutters"]

#: Statistics that rules may test, as SQL over the counts.
SHARES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "dup_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "n_words": "cast(n_words as double)",
}


def repeated_words(codes: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a window of consecutive words that occurs twice or more.

    Equal words have equal ``codes``.  Most texts have no such window, which
    one sort of hashed windows shows; the others compare theirs exactly.
    """
    if len(codes) <= window:
        return 0
    n = len(codes) - window + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n].astype(np.uint64)
    hashes.sort()
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    covered = 1
    while covered < window:  # pair up shorter windows until they span the full one
        step = min(covered, window - covered)
        codes = pd.factorize(codes[:-step] * (codes.max() + 1) + codes[step:])[0].astype(np.int64)
        covered += step
    edges = np.zeros(n + window, np.int64)
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of a whole text; all zero for null.

    Words are runs without ASCII white space; capitals and digits are the
    ASCII ones.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    first_at: dict[bytes, int] = {}
    codes = np.fromiter(map(first_at.setdefault, words, count()), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def among(kind: bytes) -> int:
        return len(raw) - len(raw.translate(None, kind))

    return (len(words), len(text) - among(b" \t\n\r\x0b\x0c"), among(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(codes), len(first_at), among(ascii_uppercase.encode()), among(digits.encode()),
            int((codes[1:] == codes[:-1]).sum()))


def with_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """(*keep, *COUNTS) of every row."""

    @pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return docs.select(*keep, counts("text").alias("counts")).select(*keep, "counts.*")


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.statistic].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


def _covers(rule: list[Condition], rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows) for c in rule)])


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> list[Condition]:
    """Add the condition with the greatest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    covered = np.ones(len(rows), bool)
    while len(rule) < MAX_CONDITIONS and bad[covered].any() and not bad[covered].all():
        here, is_bad = rows[covered], bad[covered]
        before = np.log2(is_bad.mean())
        best, best_gain = None, 1e-9
        for name in SHARES:
            values = here[name].to_numpy()
            for threshold in np.unique(np.round(np.quantile(values, np.linspace(0, 1, THRESHOLDS + 1)[:-1]), 6)):
                above = values > threshold
                if above.all() or not above.any():
                    continue
                for side, mask in ((True, above), (False, ~above)):
                    hits = is_bad[mask].sum()
                    if hits and (gain := hits * (np.log2(hits / mask.sum()) - before)) > best_gain:
                        best, best_gain = Condition(name, side, float(threshold)), gain
        if best is None:
            break
        values = here[best.statistic].to_numpy()
        below, over = values[values <= best.threshold], values[values > best.threshold]
        best = Condition(best.statistic, best.above, float((below.max() + over.min()) / 2))  # midway between the rows
        rule = [c for c in rule if (c.statistic, c.above) != (best.statistic, best.above)] + [best]
        covered &= best.holds(rows)
    return rule


def _pruned(rule: list[Condition], rows: pd.DataFrame, bad: np.ndarray) -> tuple[list[Condition], float]:
    """The shortest start of ``rule`` with the best balance on unseen rows, and its precision there."""
    def worth(part: list[Condition]) -> float:
        hit = _covers(part, rows)
        return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)

    best = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda part: (round(worth(part), 6), -len(part)))
    hit = _covers(best, rows)
    return best, float(bad[hit].mean()) if hit.any() else 0.0


def learn_rules(rows: pd.DataFrame, bad: np.ndarray) -> list[list[Condition]]:
    """Ordered rules that mark bad rows; none if nothing tells them apart.

    ``rows`` has the columns of ``SHARES``.  Every third row only prunes.
    """
    rules: list[list[Condition]] = []
    prunes = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while len(rules) < MAX_RULES:
        grow, prune = left & ~prunes, left & prunes
        if not bad[grow].any() or not bad[prune].any():
            break
        rule = _grow(rows[grow], bad[grow])
        if not rule:
            break
        rule, precision = _pruned(rule, rows[prune], bad[prune])
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, rows)
    return rules


def decision_list(rules: list[list[Condition]]) -> Column:
    """The text of the first rule that holds, or null: ``CASE WHEN rule THEN its text ... END``."""
    chosen = None
    for rule in rules:
        says = " and ".join(map(str, rule))
        test = F.expr(" and ".join(
            f"({SHARES[c.statistic]}) {'>' if c.above else '<='} double('{c.threshold!r}')" for c in rule))
        chosen = F.when(test, says) if chosen is None else chosen.when(test, says)
    return F.lit(None).cast("string") if chosen is None else chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 20,
                        max_repeated_percent: int = 30) -> DataFrame:
    """(doc_id, *COUNTS, base_failed, rule, kept) for every row of ``docs``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeated_percent`` percent repeated words; they are not kept.  For
    the others ``rule`` names the learned rule that rejects them, and ``kept``
    is true where none does.  ``labels`` has doc_id and quality (0 or 1); at
    most ``TRAINING_ROWS`` of them teach, picked by a hash of doc_id.  Null
    texts have no words.  Without labels, or without a rule that is precise
    enough, the base test alone decides.  Other columns are ignored.
    """
    picked = (labels.filter("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS))
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    sample = (with_counts(labelled, "doc_id", "quality").filter(~base)
              .select(F.xxhash64("doc_id").alias("turn"), "quality", *(F.expr(sql).cast("double").alias(name) for name, sql in SHARES.items()))
              .toPandas().sort_values(["turn", "quality"], ignore_index=True))
    rules = learn_rules(sample, sample["quality"].to_numpy() == 0) if len(sample) else []
    return (with_counts(docs, "doc_id").withColumn("base_failed", base)
            .withColumn("rule", F.when(~F.col("base_failed"), decision_list(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
