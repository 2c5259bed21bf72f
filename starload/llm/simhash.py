"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; a bit is set when it is set in more than half of
the hashes of the text's word shingles.  Documents whose fingerprints differ
in few bits are linked, and linked documents form components.

Equal fingerprints are merged first, so copies never meet in pairs.  Two
fingerprints within ``max_distance`` bits agree on at least two of
``max_distance + 2`` bit bands.  Each pair of bands therefore names a shard of
fingerprints that agree there, every link lies inside some shard, and each
shard is searched with a BK-tree: children hang below their parent by their
Hamming distance to it, and a search follows only the edges within
``max_distance`` of its own distance to the parent.  A crowded shard is split
again by the bits not used so far.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starload.operators.components import connected_components
from starload.session import new_run_dir, shared_root

HASH_SEED = 42
FULL = (1 << 64) - 1
HASH_BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a whole text; 0 for null or a text without words.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        to = min(n, at + HASH_BLOCK)
        grams = zip(*(words[at + i:to + i] for i in range(size)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64, to - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprints(docs: DataFrame, shingle_words: int = 3, *keep: str) -> DataFrame:
    """(doc_id, fp) and the columns ``keep``: the fingerprint of every document as a signed 64-bit number."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, shingle_words)) for t in texts], dtype="int64")

    return docs.select("doc_id", *keep, fingerprint("text").alias("fp"))


def _bands(bits: list[int], parts: int) -> list[int]:
    """``bits`` dealt into ``parts`` masks of near-equal size."""
    return [sum(1 << b for b in bits[i::parts]) for i in range(parts)]


def _first_masks(max_distance: int) -> list[int]:
    return [a | b for a, b in combinations(_bands(list(range(64)), max_distance + 2), 2)]


def _finer_masks(mask: int, max_distance: int) -> list[int]:
    """Masks that fix more bits than ``mask``; close fingerprints agree on at least one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | part for part in _bands(free, max_distance + 1)]


def tree_links(found: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of ``found`` that are reachable within ``max_distance`` bits.

    Every fingerprint is searched for in the BK-tree of those before it and
    then added.  A link between two already connected ones is left out, so
    there are fewer links than fingerprints.
    """
    if not found:
        return []
    parent = {fp: fp for fp in found}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    tree: dict[int, dict[int, int]] = {found[0]: {}}
    for fp in found[1:]:
        search = [found[0]]
        while search:
            node = search.pop()
            distance = ((node ^ fp) & FULL).bit_count()
            if distance <= max_distance and root(node) != root(fp):
                parent[root(fp)] = root(node)
                links.append((node, fp))
            search += [child for edge, child in tree[node].items() if abs(edge - distance) <= max_distance]
        if fp not in tree:
            node = found[0]
            while (edge := ((node ^ fp) & FULL).bit_count()) in tree[node]:
                node = tree[node][edge]
            tree[node][edge] = fp
            tree[fp] = {}
    return links


def links(distinct: DataFrame, max_distance: int = 2, shard_size: int = 4096) -> DataFrame:
    """(a, b): links that connect distinct fingerprints ``fp`` at ``max_distance`` or fewer bits.

    ``shard_size`` bounds the BK-tree of a task: larger shards are split by
    finer masks until they fit, or until so few bits are free that they must.
    """

    @pandas_udf("array<struct<a:long,b:long>>")
    def search(shards: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in tree_links([int(x) for x in s], max_distance)] for s in shards])

    found = None
    masks = {0: _first_masks(max_distance)}
    rows = distinct.select("fp", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = F.create_map(*(x for m, parts in masks.items()
                               for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in parts)))))
        dealt = rows.select("fp", F.explode(finer[F.col("mask")]).alias("mask")).withColumn(
            "key", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shards = dealt.join(sizes, ["mask", "key"]).checkpoint()
        small = shards.filter(F.col("n") <= shard_size)
        part = (small.groupBy("mask", "key").agg(F.collect_list("fp").alias("shard"))
                .select(F.explode(search("shard")).alias("link")).select("link.*"))
        found = part if found is None else found.union(part)
        rows = shards.filter(F.col("n") > shard_size).select("fp", "mask").distinct()
        crowded = [r["mask"] & FULL for r in rows.select("mask").distinct().collect()]  # masks are few by construction
        masks = {m: _finer_masks(m, max_distance) for m in crowded}
    return found.distinct()


def _rooted(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``distinct`` fingerprints ``fp`` with ``root``, the fingerprint that names their component."""
    labels = connected_components(links(distinct.select("fp"), max_distance))
    return (distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left")
            .withColumn("root", F.coalesce("root", "fp")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the
    smallest doc_id reachable over links, the document itself included.  Null
    and empty texts have fingerprint zero and are linked like any other;
    repeated rows each stay.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    rooted = _rooted(distinct, max_distance)
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(ids, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One document of each component: the one with the smallest doc_id, and of equal ids any one.

    Columns stay as they are.  Rows are told apart by a number that is stored
    with them, so repeated ids and rows without an id count like any others;
    a row without an id stays only if no other row of its component has one.
    The list of kept rows grows with the corpus, so documents meet it in a
    shuffle at every size.
    """
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'numbered')}/documents"
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    prints = fingerprints(numbered, shingle_words, "__row").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    rooted = _rooted(prints.groupBy("fp").agg(F.min(order).alias("first")), max_distance)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.__row")
    return numbered.join(kept.hint("merge"), "__row", "left_semi").select(docs.columns)
