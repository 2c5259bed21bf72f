"""Removal of benchmark passages from training documents.

Every run of ``WINDOW`` words of a benchmark item is a window; an item with
fewer words is one window as a whole.  The windows' hashes form a set that is
broadcast to the tasks reading the documents, which look up every run of words
as long as some window.  Hashes ignore case; a hit counts only if the words are
equal but for the case of A-Z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
BROADCAST_WINDOWS = 2_000_000   # a larger benchmark is joined by shuffle instead
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; none for null."""
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def same_case(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, CAPITALS, SMALL)


def _runs(tokens: Column, size: Column | int) -> Column:
    """Every run of ``size`` consecutive words, as an array of arrays."""
    size = F.lit(size) if isinstance(size, int) else size
    last = F.size(tokens) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                        lambda at: F.slice(tokens, at, size)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(hash, size, passage, items): each distinct window with the item_ids that hold it."""
    tokens = benchmark.select(F.col("item_id").cast("string").alias("item"), words(same_case(F.col("text"))).alias("tokens"))
    size = F.least(F.size("tokens"), F.lit(window))
    runs = tokens.filter(F.size("tokens") > 0).select("item", size.alias("size"), F.explode(_runs(F.col("tokens"), size)).alias("run"))
    return (runs.groupBy("size", F.array_join("run", " ").alias("passage"))
            .agg(F.first(F.xxhash64(F.transform("run", F.lower))).alias("hash"), F.collect_set("item").alias("items")))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, size, items): every place in a document where a window occurs.

    ``start`` counts words from 0.  Only doc_id and text of ``docs`` are read.
    """
    windows = benchmark_windows(benchmark, window).checkpoint()
    # At most ``window`` sizes: shorter ones come from items that have fewer words.
    sizes = windows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()
    if sum(r["n"] for r in sizes) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    tokens = (docs.select("doc_id", words(F.col("text")).alias("tokens"))
              .withColumn("folded", F.transform("tokens", F.lower)))
    found = None
    for size in sorted(r["size"] for r in sizes):
        last = F.size("folded") - size + 1
        hashes = F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                              lambda at: F.xxhash64(F.slice("folded", at, size))))
        # Both have ``size`` words, so this prefix is the whole passage.  An equality would become a key of the
        # join, and Spark would write out every window of a document instead of the few whose hash is found.
        said = F.concat(same_case(F.array_join(F.slice("tokens", F.col("start") + 1, size), " ")), F.lit(" "))
        hits = (tokens.select("doc_id", "tokens", F.posexplode(hashes).alias("start", "hash"))
                .join(windows.filter(F.col("size") == size), "hash")
                .filter(F.startswith(said, F.concat("passage", F.lit(" "))))
                .select("doc_id", "start", "size", "items"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return tokens.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"),
                             F.array().cast("array<string>").alias("items")).limit(0)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs``.

    ``n_hit`` counts the words inside any window, each once, and ``items`` has
    the sorted item_ids, as text, whose windows occur.  Null and empty texts
    have no words, and null or empty items no windows.  Rows that share a
    doc_id, or have none, share their hits too.
    """
    # Sorted by start, a span adds the words that lie beyond the end of all spans before it.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["end"]))).alias("n"),
            F.greatest(so_far["end"], span["end"]).alias("end")),
        lambda so_far: so_far["n"])
    hits = (contaminated_spans(docs, benchmark, window).groupBy(F.col("doc_id").alias("hit_id"))
            .agg(covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents without any window of the benchmark, with their columns.

    Of rows that share a doc_id all go if one is hit; rows without an id stay.
    """
    hit = contaminated_spans(docs, benchmark, window).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
