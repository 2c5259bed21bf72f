"""Packing of tokenised documents into training sequences by minimum bin slack.

Each sequence takes the longest piece left and then, of all combinations of
the other lengths, the one that fills it best.  A bitset holds every sum that
the lengths seen so far can reach, so the fullest sum and the pieces that make
it are found without trying combinations.  Pieces of one length are
interchangeable: the plan works on the number of pieces of each length, a
table no longer than a sequence, and repeats a combination as often as the
pieces last.  Spark counts the lengths, ranks the pieces of each, and looks up
their places in the plan.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from starload.llm.ranking import rank_in_groups
from starload.session import shared_root

SEQUENCE_TOKENS = 4096
END_ID = 1
KNOWN_WORDS = 350_000    # tokenised words a task remembers, twice: the latest and those before
HELD_BYTES = 4 << 20     # token ids a task holds before it passes them on
#: Words of printable ASCII and Latin letters, and the parts that the tokenizer splits them into.
LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
#: Byte-level vocabularies write a byte as its own character if that is visible, and else as one from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(HIDDEN)}


class WordTokens(dict):
    """Token ids of a word, as little-endian 32-bit numbers.

    The tokenizer lower-cases, drops white space and never joins letters
    across it, so a text's ids are those of its words in turn.  A Latin word
    needs the vocabulary only; any other goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.before: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
        found = self.tokenizer.model.tokenize(letters)
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _encoded(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            small = word.lower()
            return self._part(word) if small == word else self[small]
        if LATIN.fullmatch(word) and "<|" not in word:
            parts = PARTS.findall(word.lower())
            # A part that is a word of its own is looked up among the words.
            return self._part(parts[0]) if len(parts) == 1 else b"".join(map(self.__getitem__, parts))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self._encoded(word)
        if len(self) >= KNOWN_WORDS:
            self.before = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text and ``END_ID``; of a null or empty text only the latter."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, filter(None, words))) + END_ID.to_bytes(4, "little")


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS,
                 keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): documents as token ids, cut where longer than ``size``.

    ``ids`` holds little-endian 32-bit numbers.  ``tokenizer_path`` is a file
    that every machine can read.
    """
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_path)
        for batch in batches:
            row, columns, held = [], [[] for _ in names], 0
            for at, text in enumerate(batch.column("text")):
                ids = tokens.encode(text.as_py())
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    row.append(at)
                    for column, value in zip(columns, (piece, piece * size, len(part) // 4, zlib.crc32(part), part)):
                        column.append(value)
                held += len(ids)
                if held >= HELD_BYTES or at == batch.num_rows - 1:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row, pa.int64())), *map(pa.array, columns, kinds)],
                                                     names=["doc_id", *names])
                    row, columns, held = [], [[] for _ in names], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def fullest(room: int, lengths: list[int], left: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``lengths`` are those left, longest first."""
    mask = (2 << room) - 1
    reached = [1]          # bit s of the n-th bitset: a sum of s is possible with the first n items
    items: list[tuple[int, int]] = []
    for length in lengths:
        if length > room:
            continue
        count, batch = min(left[length], room // length), 1
        while count and not reached[-1] >> room & 1:
            take = min(batch, count)   # 1, 2, 4 ... pieces at once reach any number of them
            items.append((length, take))
            reached.append((reached[-1] | reached[-1] << length * take) & mask)
            count -= take
            batch *= 2
        if reached[-1] >> room & 1:
            break
    total = reached[-1].bit_length() - 1
    chosen: dict[int, int] = {}
    for n in range(len(items), 0, -1):
        if not reached[n - 1] >> total & 1:
            length, take = items[n - 1]
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """(length, first, repeats, sequence, offset): where the pieces of each length go.

    Pieces ``first`` to ``first + k * repeats - 1`` of a length fill ``k``
    places in each of ``repeats`` sequences from ``sequence`` on, one place
    after the other, the first of them at ``offset``.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    lengths = sorted(left, reverse=True)
    rows, sequence = [], 0
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = fullest(size - longest, lengths, left)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // k for length, k in chosen.items())
        offset = 0
        for length, k in chosen.items():
            for _ in range(k):
                rows.append((length, used[length], repeats, sequence, offset))
                used[length] += repeats
                left[length] -= repeats
                offset += length
        sequence += repeats
        lengths = [length for length in lengths if left[length]]
    return pd.DataFrame(rows, columns=["length", "first", "repeats", "sequence", "offset"], dtype="int64")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, in few sequences of at most ``size`` tokens.

    ``pieces`` needs doc_id, piece and length (1 to ``size``), and must give
    the same rows each time it is read.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, size).sort_values(["length", "first"])
    shared = pieces.sparkSession.sparkContext.broadcast(plan.to_numpy())

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        span = np.int64(1) << 44
        at = np.searchsorted(rows[:, 0] * span + rows[:, 1], length.to_numpy() * span + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": rows[at, 3] + rank.to_numpy() - rows[at, 1], "offset": rows[at, 4]})

    order = [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")]
    ranked = rank_in_groups(pieces, F.col("length"), order, "__rank")
    return (ranked.withColumn("__place", place("length", "__rank"))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset) for every piece of every row.

    Null and empty texts are one piece that holds the end token.  Repeated
    rows are packed each.  An empty table gives an empty result.  The pieces
    are stored once in the checkpoint folder, so texts are tokenised once.
    """
    shared_root(docs.sparkSession)
    return pack(token_pieces(docs, tokenizer_path, size, keep_ids).checkpoint(), size)
