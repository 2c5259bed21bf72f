"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary training documents each get a model of how their words are
spelled: the probability of a letter after up to ``ORDER - 1`` letters of the
same word.  Letter models also know inflected and compounded forms that never
occurred in training.  Counts seen in one class are discounted, and the mass
taken from them goes to one shared backoff distribution built from the counts
of both classes, so a rare expression weighs little unless its parts tell the
classes apart.  Because the backoff is shared, it cancels wherever a letter
was not seen after its context.

A document is judged by the difference of its two log-likelihoods per word:
over the whole text, in its most toxic stretch and word, and by how much its
strongly toxic words add up to for its length.  A logistic curve turns these
signals into a probability.

Every letter sequence counts under its full name.  Models that fit in a task's
memory are sent to the tasks, which rate words as they meet them.  Larger ones
stay in Spark: there each distinct word of the corpus is rated by joining its
sequences to the models, tasks hold the ratios of the most frequent words, and
the other words of a text are joined to it.  The scores are the same either way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starload.llm.logistic import fit_logistic, logistic

ORDER = 5
DISCOUNT = 0.75
STRETCH = 8              # words
STRONG = 3.0             # a word this much likelier in toxic text (natural log) counts as strongly toxic
SIGNALS = ["whole", "stretch", "peak", "strong", "length"]
CALIBRATION_ROWS = 4000  # labelled rows of each class that fit the logistic curve, at most
KNOWN_SEQUENCES = 1_000_000  # letter sequences of a model that tasks hold, at most
KNOWN_WORDS = 500_000    # words whose ratios a task holds, at most
COUNTED_WORDS = 500_000  # words a task counts before it passes the counts on and starts afresh
WORD = regex.compile(r"[\p{L}\p{N}]+")


def _sequences(word: Column) -> Column:
    """The letter sequences of a word, one for each letter and one for its end."""
    spelled = F.concat(F.lit("^"), word, F.lit("$"))
    return F.transform(F.sequence(F.lit(2), F.length(spelled)), lambda end: F.substring(
        spelled, F.greatest(F.lit(1), end - ORDER + 1), F.least(end, F.lit(ORDER))))


def spelling_counts(docs: DataFrame, toxic: Column, half: Column) -> DataFrame:
    """Letter sequences with their counts by class and half: ``t0 t1 o0 o1``.

    Words are counted first, so the sequences of a word are spelled out once.
    """
    words = docs.select(toxic.alias("toxic"), half.alias("half"), F.explode(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word")).filter("word <> ''")

    def count(is_toxic: int, is_half: int) -> Column:
        return F.count(F.when((F.col("toxic") == is_toxic) & (F.col("half") == is_half), 1))

    names = {"t0": (1, 0), "t1": (1, 1), "o0": (0, 0), "o1": (0, 1)}
    counted = words.groupBy("word").agg(*(count(*v).alias(k) for k, v in names.items()))
    grams = counted.select(*names, F.explode(_sequences(F.col("word"))).alias("gram"))
    return grams.groupBy("gram").agg(*(F.sum(k).alias(k) for k in names))


def spelling_model(counts: DataFrame, toxic: Column, ordinary: Column) -> tuple[DataFrame, DataFrame]:
    """The log-likelihood ratios of the two Kneser-Ney models of ``counts``.

    The first table has (gram, seen) for every letter sequence, the second
    (context, unseen) for letters that were not seen after their context.

    The backoff of a letter is the number of different letters that precede
    its sequence; sequences at the start of a word have no such letter and
    count their occurrences in both classes.
    """
    grams = (counts.select("gram", toxic.alias("t"), ordinary.alias("o")).filter("t + o > 0")
             .withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
             .withColumn("tail", F.expr("if(gram like '^%', gram, substring(gram, 2))"))
             .withColumn("weight", F.expr("if(gram like '^%', t + o, 1)")))
    contexts = grams.groupBy("context").agg(
        F.sum("t").alias("ct"), F.sum("o").alias("co"),
        F.count(F.expr("if(t > 0, 1, null)")).alias("kt"), F.count(F.expr("if(o > 0, 1, null)")).alias("ko"))
    tails = grams.groupBy("tail").agg(F.sum("weight").alias("wt"))
    ends = tails.groupBy(F.expr("substring(tail, 1, length(tail) - 1)").alias("head")).agg(F.sum("wt").alias("wh"))
    tails = tails.withColumn("head", F.expr("substring(tail, 1, length(tail) - 1)")).join(ends, "head")
    shared = F.col("wt") / F.col("wh")

    def spare(kinds: str, total: str) -> Column:
        return F.when(F.col(total) > 0, DISCOUNT * F.col(kinds) / F.col(total)).otherwise(1.0)

    def probability(seen: str, kinds: str, total: str) -> Column:
        own = F.greatest(F.col(seen) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(total), F.lit(1))
        return own + spare(kinds, total) * shared

    rated = grams.join(contexts, "context").join(tails, "tail").select(
        "gram", F.log(probability("t", "kt", "ct") / probability("o", "ko", "co")).alias("seen"))
    return rated, contexts.select("context", F.log(spare("kt", "ct") / spare("ko", "co")).alias("unseen"))


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): the distinct words of all texts and how often they occur."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall((text or "").lower()))
                if len(counts) >= COUNTED_WORDS:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_ratios(words: DataFrame, models: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """``words`` (word, n) with a column for each of ``models``: how much likelier the word is in toxic text."""
    grams = words.select("word", "n", F.explode(_sequences(F.col("word"))).alias("gram"))
    rated = grams.select("gram").distinct().withColumn("context", F.expr("substring(gram, 1, length(gram) - 1)"))
    for name, (seen, unseen) in models.items():
        # Single precision, so that sums don't depend on the order of the rows.
        rated = (rated.join(seen, "gram", "left").join(unseen, "context", "left")
                 .withColumn(name, F.coalesce("seen", "unseen", F.lit(0.0)).cast("float")).drop("seen", "unseen"))
    return (grams.join(rated.drop("context"), "gram").groupBy("word", "n")
            .agg(*(F.sum(name).alias(name) for name in models)))


def text_signals(text: str | None, ratio_of: dict[str, float]) -> tuple[float, ...]:
    """``SIGNALS`` of a whole text; all zero without words."""
    words = WORD.findall((text or "").lower())
    if not words:
        return (0.0,) * len(SIGNALS)
    ratios = np.fromiter(map(ratio_of.__getitem__, words), np.float64, len(words))
    sums = np.concatenate(([0.0], np.cumsum(ratios)))
    size = min(STRETCH, len(words))
    return (float(ratios.mean()), float((sums[size:] - sums[:-size]).max() / STRETCH), float(ratios.max()),
            float(np.log1p(np.maximum(ratios - STRONG, 0).sum())), float(np.log1p(len(words))))


class _Ratios(dict):
    """Ratios by word: those given, those of the text at hand in ``own``, and others from the models."""

    own: dict[str, float] = {}

    def __init__(self, known: dict[str, float], seen: dict[str, float], unseen: dict[str, float]):
        super().__init__(known)
        self.seen, self.unseen = seen, unseen

    def __missing__(self, word: str) -> float:
        if word in self.own:
            return self.own[word]
        if len(self) >= KNOWN_WORDS:
            self.clear()
        spelled, total = f"^{word}$", 0.0
        for end in range(2, len(spelled) + 1):
            gram = spelled[max(0, end - ORDER):end]
            ratio = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if ratio is None else ratio
        self[word] = total
        return total


def _as_dict(rows: DataFrame) -> dict[str, float]:
    """The two columns of ``rows`` as keys and single-precision values."""
    key, value = rows.columns
    found = rows.select(key, F.col(value).cast("float").cast("double").alias(value)).toArrow()
    return dict(zip(found[key].to_pylist(), found[value].to_pylist()))


def _frequent(ratios: DataFrame) -> dict[str, float]:
    """The ratios of the most frequent words, at most ``KNOWN_WORDS``."""
    digits = F.length(F.bin("n"))
    sizes = {r["digits"]: r["words"] for r in ratios.groupBy(digits.alias("digits")).agg(F.count("*").alias("words")).collect()}
    held, least = 0, 65
    for n in sorted(sizes, reverse=True):
        if held + sizes[n] > KNOWN_WORDS:
            break
        held, least = held + sizes[n], n
    found = ratios.filter(digits >= least).select("word", "ratio").toArrow()
    return dict(zip(found["word"].to_pylist(), found["ratio"].to_pylist()))


def _signals(docs: DataFrame, model: tuple[DataFrame, DataFrame], fits: bool, *keep: str) -> DataFrame:
    """``keep`` and ``__signals`` of every row; ``fits`` tells whether tasks can hold the model."""
    if fits:
        known = ({}, *map(_as_dict, model))
    else:
        ratios = word_ratios(vocabulary(docs), {"ratio": model}).checkpoint()
        known = (_frequent(ratios), {}, {})
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @pandas_udf("array<string>")
    def rare_words(texts: pd.Series) -> pd.Series:
        frequent = shared.value[0].keys()
        return pd.Series([list(set(WORD.findall((t or "").lower())) - frequent) for t in texts], dtype=object)

    @pandas_udf(", ".join(f"{s} double" for s in SIGNALS))
    def signals(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        ratio_of = _Ratios(*shared.value)
        for texts, words, values in batches:
            rows = []
            for text, rare, own in zip(texts, words, values):
                ratio_of.own = {} if rare is None else dict(zip(rare, own))
                rows.append(text_signals(text, ratio_of))
            yield pd.DataFrame(rows, columns=SIGNALS)

    if fits:
        none = F.lit(None)
        return docs.select(*keep, signals("text", none.cast("array<string>"), none.cast("array<double>")).alias("__signals"))
    # Texts whose keys are equal by chance get each other's words too, which changes no ratio.
    keyed = docs.withColumn("__text_key", F.xxhash64("text"))
    rare = (keyed.select("__text_key", F.explode(rare_words("text")).alias("word")).distinct().join(ratios, "word")
            .groupBy("__text_key").agg(F.collect_list(F.struct("word", "ratio")).alias("__rare")))
    return keyed.join(rare.hint("merge"), "__text_key", "left").select(
        *keep, signals("text", F.col("__rare.word"), F.col("__rare.ratio")).alias("__signals"))


def _learn(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[tuple[DataFrame, DataFrame], bool, list[float]] | float:
    """The model, whether tasks can hold it, and the weights of its signals, or the share of toxic labels if they have one class only.

    Labels grow with the corpus, so texts meet them in a shuffle at every
    size, and once: the calibration rows are picked by id and read again.
    """
    known = labels.select("doc_id", "toxic").filter("toxic in (0, 1)").distinct().hint("merge")
    texts = docs.select("doc_id", "text").filter(learn & F.col("text").isNotNull())
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    labelled = texts.select("doc_id").join(known, "doc_id")
    share = labelled.agg(F.avg("toxic"), F.min("toxic"), F.max("toxic")).first()
    if share[1] == share[2]:
        return float(share[0] or 0.0)
    counts = spelling_counts(texts.join(known, "doc_id"), F.col("toxic"), half).checkpoint()
    order = F.xxhash64("doc_id", F.lit("calibration"))
    picked = None
    for toxic in (0, 1):
        part = labelled.filter((half == 1) & (F.col("toxic") == toxic)).distinct().orderBy(order).limit(CALIBRATION_ROWS)
        picked = part if picked is None else picked.union(part)
    fits = counts.count() <= KNOWN_SEQUENCES
    chosen = texts.join(F.broadcast(picked), "doc_id").select("toxic", "text").checkpoint()
    first_half = spelling_model(counts, F.col("t0"), F.col("o0"))
    rated = _signals(chosen, first_half, fits, "toxic").select("toxic", "__signals.*").toPandas()
    weights = fit_logistic(rated[SIGNALS].to_numpy(), rated["toxic"].to_numpy(), float(share[0]))
    return spelling_model(counts, F.expr("t0 + t1"), F.expr("o0 + o1")), fits, weights


def with_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``docs`` with ``score`` in the place of any column of that name: the probability that a text is toxic.

    ``labels`` has doc_id and toxic (0 or 1); only documents for which
    ``learn`` holds teach the model, all of them.  The logistic curve is
    fitted on at most ``CALIBRATION_ROWS`` rows of each class, scored by a
    model of the other half of the training rows.

    Null and empty texts are scored like a text without evidence.  Rows with
    null labels or ids teach nothing.  Without labels of both classes every
    document gets the share of toxic labels (0 without any).
    """
    columns = [c for c in docs.columns if c != "score"]
    learned = _learn(docs, labels, learn)
    if isinstance(learned, float):
        return docs.select(*columns, F.lit(learned).alias("score"))
    model, fits, weights = learned
    signals = _signals(docs, model, fits, *columns)
    return signals.select(*columns, logistic(sum(
        (F.col(f"__signals.{s}") * w for s, w in zip(SIGNALS, weights[1:])), F.lit(weights[0]))).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with their columns."""
    texts = docs.withColumnRenamed("score", "__own_score")
    kept = with_toxicity(texts, labels, learn).filter(F.col("score") < threshold).drop("score")
    return kept.withColumnRenamed("__own_score", "score").select(docs.columns)
