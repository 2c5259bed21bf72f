"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are merged first.  The distinct sets are
then partitioned into families of similar ones, such that two similar sets
never end up in different families: the space of shingles is cut into more
parts than two similar sets can have differences, so they agree on a part as a
whole, and sets that agree on a part join one family.  Parts that hold only a
passage common to many documents would tie unrelated ones into one family that
outgrows the corpus, so each set leaves out as many of its commonest parts as it
can without losing a similar set.

Inside a family a token-group matrix holds, for groups of a few sets, the union
of their shingles.  The overlap of a set with that union bounds its similarity
to every member, and only groups that this bound leaves open are compared set
by set.  Large families are dealt into blocks, and pairs of blocks are searched
by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starload.operators.components import connected_components
from starload.operators.skew import join_splitting_hot_keys
from starload.session import shared_root

GROUP_SETS = 32              # sets whose union is one row of the token-group matrix
BLOCK_SETS = 256             # sets of a family that a task compares with as many others
BLOCK_SHINGLES = 1 << 18     # and the most shingles that they have together, longer sets aside
HOT_SHARE = 1000             # a set held by one in so many documents is joined by broadcast
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def shingle_set(text: str | None, words: int = 4) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a whole text.

    A-Z are lower-cased and words are runs without ASCII white space.  A text
    shorter than a shingle is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    grams = hashes[:len(found) - size + 1]
    for i in range(1, size):
        grams = (grams ^ grams >> _HALF) * _MIX + hashes[i:len(found) - size + 1 + i]
    return np.unique((grams ^ grams >> _HALF) * _MIX)


def _set_key(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


class Parts:
    """How the space of shingles is cut for sets of each size.

    Sizes fall into classes such that a set's similar partners are in its own
    class or a neighbouring one.  Two sets meet in the class of the smaller
    one, so a set is cut for its own class and the one below.  With ``d``
    the most differences there can be, a class has ``d + 1 + spare`` parts:
    two similar sets agree on more than ``spare`` of them.  If these were all
    empty, both sets would have more than ``spare`` empty parts.  Such sets
    also join over their smallest shingles, of which similar ones share one.

    So a set with ``e`` empty parts can leave out its ``spare - e`` commonest
    parts: similar sets agree on more non-empty parts than either leaves out,
    and the rarest of these stays in both.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]      # the largest size of each class

    def _class(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] * 100 // self.percent, self.tops[-1] + 1))
        return int(np.searchsorted(self.tops, size))

    def _differences(self, level: int) -> int:
        top = self.tops[level]
        return (top + top * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """64-bit signatures of the non-empty parts of a set; similar sets share at least one."""
        return self.spared_signatures(shingles)[0]

    def spared_signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The signatures, and for each its ``cut``: the class it is for, times 65,536, plus how many
        of the set's signatures with this cut can be left out, the commonest first."""
        if not len(shingles):
            return shingles, np.empty(0, np.int32)
        own = self._class(len(shingles))
        found, cuts = [], []
        for level in (own, own - 1):
            most = self._differences(level) if level >= 0 else 0
            if not most:
                continue     # only equal sets are similar at this size
            spare = 2 + most // 8
            parts = most + 1 + spare
            part = (shingles >> _HALF) * np.uint64(parts) >> _HALF
            starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
            label = part[starts] + np.uint64(level << _HALF.item())
            empty = parts - len(starts)
            found.append(np.add.reduceat(shingles, starts) ^ (label + np.uint64(1)) * _MIX)
            cuts.append(np.full(len(starts), (level << 16) + min(max(spare - empty, 0), 65_535), np.int32))
            if empty > spare:
                prefix = len(shingles) - -(-len(shingles) * self.percent // 100) + 1
                found.append(~(shingles[:prefix] + np.uint64(level)))
                cuts.append(np.full(len(found[-1]), level << 16, np.int32))
        return (np.concatenate(found), np.concatenate(cuts)) if found else (shingles[:0], np.empty(0, np.int32))


def _keyed(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, row, n, key) of every row; ``key`` tells sets apart and is null for an empty one."""

    @pandas_udf("n long, key long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, words) for t in texts]
        return pd.DataFrame({"n": [len(s) for s in sets],
                             "key": pd.array([_set_key(s) if len(s) else None for s in sets], "Int64")})

    return (docs.select("doc_id", _row(), measure("text").alias("set")).select("doc_id", "row", "set.*"))


def _row():
    return F.xxhash64("doc_id", "text").alias("row")


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, key, cut) for the distinct sets of each task."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, seen = Parts(percent), set()
        for batch in batches:
            keys, found, cuts, held = [], [], [], 0
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), words)
                key = _set_key(shingles)
                if key in seen:
                    continue     # copies would only repeat the signatures
                seen.add(key)
                signatures, cut = parts.spared_signatures(shingles)
                found.append(signatures)
                cuts.append(cut)
                keys.append(np.full(len(cut), key, np.int64))
                held += len(cut)
                if held > 1 << 19:
                    yield _batch(found, keys, cuts)
                    keys, found, cuts, held = [], [], [], 0
            if held:
                yield _batch(found, keys, cuts)

    def _batch(found, keys, cuts):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys)),
                                           pa.array(np.concatenate(cuts))], names=["signature", "key", "cut"])

    return docs.select("text").mapInArrow(sign, "signature long, key long, cut int")


def _agreeing(signed: DataFrame) -> DataFrame:
    """(a, b): links between sets that agree on a signature which both keep; ``signed`` has signature, key and cut."""
    same = Window.partitionBy("signature")
    shared = (signed.select("*", F.count(F.lit(1)).over(same).alias("uses"), F.min("key").over(same).alias("low"),
                            F.max("key").over(same).alias("high"))
              .filter("low <> high").select("signature", "key", "cut", "uses").distinct())
    commonest = F.row_number().over(Window.partitionBy("key", "cut").orderBy(F.desc("uses"), "signature"))
    kept = shared.withColumn("place", commonest).filter(F.col("place") > F.col("cut") % (1 << 16))
    before = F.lag("key").over(same.orderBy("key"))
    return kept.select(F.col("key").alias("a"), before.alias("b")).filter("a <> b")


def set_links(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that connect all similar sets, as far as these reach each other.

    With ``sides`` only sets of different sides are compared.  A link between
    sets that are already connected is left out.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")     # groups hold sets of similar size
    sizes, sets = sizes[order], [sets[i] for i in order]
    sides = np.arange(len(sets)) if sides is None else sides[order]
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of a single set can't overlap; the others become the matrix's columns.
    shared = np.cumsum(counts > 1) - 1
    width = int(shared[-1]) + 1
    cuts = np.cumsum(sizes)[:-1]
    sets = [shared[c[counts[c] > 1]] for c in np.split(columns, cuts)]
    root = np.arange(len(sets))
    links = []
    for first in range(0, len(sets), GROUP_SETS):
        group = np.arange(first, min(first + GROUP_SETS, len(sets)))
        member = np.zeros((len(group), width), bool)
        for at, i in enumerate(group):
            member[at, sets[i]] = True
        union = member.any(axis=0)
        for query in range(first, len(sets)):     # all sets before met this group as members of their own
            if sizes[group[-1]] * 100 < sizes[query] * percent:
                break
            open_ = union[sets[query]].sum() * (100 + percent) >= percent * (sizes[query] + sizes[first])
            if not open_:
                continue
            rest = group[(root[group] != root[query]) & (sides[group] != sides[query])]
            if not len(rest):
                continue
            overlap = member[rest - first][:, sets[query]].sum(axis=1)
            for other in rest[overlap * (100 + percent) >= percent * (sizes[query] + sizes[rest])]:
                if root[other] != root[query]:
                    root[root == root[other]] = root[query]
                    links.append((int(order[other]), int(order[query])))
    return links


def _family_links(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect the similar sets of each family; ``members`` has family, key and shingles."""

    @pandas_udf("array<struct<a:long,b:long>>")
    def search(blocks: pd.Series, same: pd.Series) -> pd.Series:
        out = []
        for sets, alone in zip(blocks, same):
            keys = [s["key"] for s in sets]
            sides = None if alone else np.array([s["block"] for s in sets])
            found = set_links([np.frombuffer(s["shingles"], np.uint64) for s in sets], percent, sides)
            out.append([{"a": keys[a], "b": keys[b]} for a, b in found])
        return pd.Series(out)

    wanted = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.length("shingles")) / (8 * BLOCK_SHINGLES))
    families = members.groupBy("family").agg(F.ceil(wanted).cast("int").alias("blocks"))
    dealt = (members.join(families, "family").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    pairs = dealt.groupBy("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("key", "block", "shingles")).alias("sets"))
    return (pairs.filter(F.size("sets") > 1)
            .select(F.explode(search("sets", F.col("low") == F.col("high"))).alias("link")).select("link.*"))


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked when the intersection of their shingle sets has
    at least ``percent`` percent of the size of the union.  ``component_id`` is
    the smallest doc_id reachable over links, the document itself included.
    Null texts and texts without words have no shingles and no links; repeated
    rows each stay.  Shingles and sets are told apart by 64-bit hashes.  An
    empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    keyed = _keyed(docs, words).checkpoint()
    families = connected_components(_agreeing(_signatures(docs, words, percent))).withColumnsRenamed({"node": "key", "root": "family"})

    @pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).tobytes() for t in texts])

    # One document stands for each set that has a family.
    chosen = keyed.groupBy("key").agg(F.min("row").alias("row")).join(families, "key")
    members = (docs.select(_row(), "text").join(chosen, "row").dropDuplicates(["key"])
               .select("family", "key", shingles("text").alias("shingles")).checkpoint())
    labels = connected_components(_family_links(members, percent))
    sets = (keyed.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
            .join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    ids = sets.groupBy("root").agg(F.min("first").alias("component_id"))
    named = sets.join(ids, "root").select("key", "copies", "component_id").checkpoint()
    # At most HOT_SHARE sets can be held by that share of the documents.
    hot = [r["key"] for r in named.filter(F.col("copies") > keyed.count() / HOT_SHARE).select("key").collect()]
    joined = join_splitting_hot_keys(keyed, named.drop("copies"), "key", "left", hot)
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
