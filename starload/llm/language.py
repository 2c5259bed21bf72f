"""Language identification by compression.

Every language gets a dictionary of raw text.  A document is encoded with each
dictionary in turn, and the language whose dictionary makes it smallest wins:
text compresses best after more of the same language.  Case, digits and
punctuation are ignored, since they would hide strings that texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 128   # training texts in a dictionary, at most
CHARS_PER_TEXT = 512       # characters that each of them gives
PASSAGE_BYTES = 8192       # a text is encoded in passages, each straight after the dictionary
NO_LETTERS = regex.compile(r"\P{L}+")
#: Finds matches of four bytes on, which short common words need.
PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, min_match=4, search_log=1, hash_log=15, chain_log=16, window_log=18,
    target_length=16, write_content_size=False, write_dict_id=False)


def letters_only(text: str) -> str:
    """``text`` in lower case, with one space for every run of other characters."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(docs: DataFrame, learn: Column) -> dict[str, bytes]:
    """Raw dictionary text by language, from the ``text`` and ``lang`` of rows for which ``learn`` holds.

    Texts are picked by a hash of their content, and each gives a slice from a
    place that the hash sets, so a dictionary is bounded and doesn't favour
    the openings of texts.
    """
    place = F.xxhash64("text")
    rows = (docs.filter(learn & F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", place.alias("place"), F.expr(
                f"substring(text, cast(1 + pmod(xxhash64(text), greatest(length(text) - {CHARS_PER_TEXT}, 1)) as int), "
                f"{CHARS_PER_TEXT})").alias("slice")).distinct())
    first = F.row_number().over(Window.partitionBy("lang").orderBy("place", "slice"))
    slices = rows.withColumn("n", first).filter(F.col("n") <= TEXTS_PER_LANGUAGE).orderBy("lang", "n").collect()
    texts: dict[str, list[str]] = {}
    for row in slices:
        texts.setdefault(row["lang"], []).append(row["slice"])
    return {lang: " ".join(map(letters_only, parts)).encode("utf-8", "surrogatepass") for lang, parts in sorted(texts.items())}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for lang, raw in dictionaries.items():
        content = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=PARAMETERS)
        found[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=PARAMETERS)
    return found


def smallest(text: str | None, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language that encodes a whole text smallest, and its lead over the second as a share of the second.

    ``und`` and 0 for a null text, a text without letters, or without any
    language.  A single language leads by 1.  Ties go to the language first
    in the alphabet.
    """
    letters = letters_only(text or "")
    if not by_language or not letters:
        return UNKNOWN, 0.0
    raw = letters.encode("utf-8", "surrogatepass")
    passages = [raw[i:i + PASSAGE_BYTES] for i in range(0, len(raw), PASSAGE_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in passages), lang) for lang, c in by_language.items())
    return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, learn: Column, min_margin: float = 0.02) -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row of ``docs``.

    ``score`` is the winner's margin, 0 to 1; ``accepted`` is false where it
    is below ``min_margin``, as for mixed or very short texts.  Dictionaries
    are learned from rows for which ``learn`` holds.  Without any such row
    every text is ``und``.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_dictionaries(docs, learn))

    @pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        by_language = compressors(shared.value)
        for texts in batches:
            yield pd.DataFrame([smallest(t, by_language) for t in texts], columns=["lang_pred", "score"])

    return (docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.*")
            .withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_margin)))
