"""Secrets in documents, found through a trigram index.

Running every rule over every text is slow, and most texts hold no secret.
From each rule's pattern follows a condition on trigrams: strings that match it
must contain certain three-letter runs.  Texts are indexed by the trigrams that
the rules ask for, in segments that fit in memory; a rule's condition is
answered by uniting and intersecting posting lists, and only the texts left are
searched with the pattern.  A rule without mandatory trigrams searches all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

SEGMENT_BYTES = 4 << 20
MAX_STRINGS = 64          # alternatives that are spelled out before a pattern is cut into parts


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if ``group`` of it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_password", r"[a-z][a-z0-9+]{0,30}+://[^\s:/@]*+:[^\s/@]{3,}+@[^\s/]+"),
)

#: A condition on trigrams: one trigram, ("and", conditions), ("or", conditions), or None where any text may match.
Condition = bytes | tuple | None


def _all_of(parts: list[Condition]) -> Condition:
    parts = [p for p in parts if p is not None]
    return ("and", tuple(parts)) if parts else None


def _any_of(parts: list[Condition]) -> Condition:
    return None if not parts or None in parts else ("or", tuple(parts))


def _contains(strings: set[str]) -> Condition:
    """What holds if one of ``strings`` occurs."""
    raw = [s.encode() for s in sorted(strings)]
    return _any_of([_all_of([s[i:i + 3] for i in range(len(s) - 2)]) for s in raw])


def _strings(op, value) -> set[str] | None:
    """All lower-case strings that a part of a pattern matches, or None if they are many."""
    found: set[str] | None = None
    if op is sre.LITERAL:
        found = {chr(value).lower()} if value < 128 else None
    elif op is sre.AT:
        found = {""}
    elif op is sre.IN and all(o is sre.LITERAL and v < 128 for o, v in value):
        found = {chr(v).lower() for _, v in value}
    elif op is sre.SUBPATTERN:
        found = _sequence_strings(value[-1])
    elif op is sre.BRANCH:
        options = [_sequence_strings(o) for o in value[1]]
        found = None if None in options else set().union(*options)
    elif op is sre.MAX_REPEAT and value[1] is not sre.MAXREPEAT and value[1] <= 3:
        once = _sequence_strings(value[2])
        if once is not None:
            found, runs = set(), {""}
            for n in range(value[1] + 1):
                found |= runs if n >= value[0] else set()
                runs = {a + b for a in runs for b in once}
    return found if found is not None and len(found) <= MAX_STRINGS else None


def _sequence_strings(parts) -> set[str] | None:
    so_far = {""}
    for op, value in parts:
        more = _strings(op, value)
        if more is None or len(so_far) * len(more) > MAX_STRINGS:
            return None
        so_far = {a + b for a in so_far for b in more}
    return so_far


def _sequence_condition(parts) -> Condition:
    found, so_far = [], {""}
    for op, value in parts:
        more = _strings(op, value)
        if more is not None and len(so_far) * len(more) <= MAX_STRINGS:
            so_far = {a + b for a in so_far for b in more}
            continue
        found.append(_contains(so_far))
        so_far = more or {""}
        if more is None:
            if op is sre.SUBPATTERN:
                found.append(_sequence_condition(value[-1]))
            elif op is sre.BRANCH:
                found.append(_any_of([_sequence_condition(o) for o in value[1]]))
            elif op is sre.MAX_REPEAT and value[0] > 0:
                found.append(_sequence_condition(value[2]))
    return _all_of([*found, _contains(so_far)])


def trigram_condition(rule: Rule) -> Condition:
    """The lower-case trigrams that every match of a rule contains; None if there are none."""
    return _sequence_condition(_parser.parse(rule.pattern, rule.flags))


def _trigrams(condition: Condition) -> set[bytes]:
    if condition is None or isinstance(condition, bytes):
        return {condition} - {None}
    return set().union(*map(_trigrams, condition[1]))


class Segment:
    """Posting lists of some texts for the trigrams asked for."""

    def __init__(self, texts: list[bytes], trigrams: list[bytes], number: np.ndarray):
        self.size = len(texts)
        letters = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.uint32)
        codes = number[letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]] if len(letters) > 2 else np.zeros(0, np.uint8)
        at = np.flatnonzero(codes)
        text = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at, "right")
        self.postings = {t: np.unique(text[codes[at] == n]) for n, t in enumerate(trigrams, 1)}

    def candidates(self, condition: Condition) -> np.ndarray:
        """The texts, by place in the segment, that satisfy a condition."""
        if condition is None:
            return np.arange(self.size)
        if isinstance(condition, bytes):
            return self.postings[condition]
        kind, parts = condition
        found = self.candidates(parts[0])
        for part in parts[1:]:
            merge = np.intersect1d if kind == "and" else np.union1d
            found = merge(found, self.candidates(part))
        return found


def find_in_texts(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For every text its matches as (start, end, rule number) in code points, by start and then rule."""
    conditions = [trigram_condition(r) for r in rules]
    patterns = [re.compile(r.pattern, r.flags) for r in rules]
    trigrams = sorted(set().union(*map(_trigrams, conditions)))
    if len(trigrams) > 255:
        raise ValueError("the rules ask for more than 255 trigrams; search with fewer rules at a time")
    number = np.zeros(1 << 24, np.uint8)
    for n, t in enumerate(trigrams, 1):
        number[int.from_bytes(t, "big")] = n
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]

    def search(first: int, segment: list[bytes]) -> None:
        index = Segment(segment, trigrams, number)
        for n, (rule, condition, pattern) in enumerate(zip(rules, conditions, patterns)):
            for at in index.candidates(condition):
                found[first + at] += [(m.start(), m.end(), n) for m in pattern.finditer(texts[first + at])
                                      if m.end(rule.group) - m.start(rule.group) >= rule.min_length]

    segment, first, held = [], 0, 0
    for i, text in enumerate(texts):
        segment.append(text.encode("utf-8", "surrogatepass").lower())
        held += len(segment[-1])
        if held >= SEGMENT_BYTES:
            search(first, segment)
            segment, first, held = [], i + 1, 0
    if segment:
        search(first, segment)
    return [sorted(matches) for matches in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, secrets) for every row; secrets is an array of (kind, start, end) by start.

    Matches of one kind don't overlap, those of different kinds may.  ``start``
    and ``end`` count code points, end exclusive.  Null and empty texts have
    none.  Other columns are ignored.
    """

    @pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = find_in_texts(["" if t is None else t for t in texts], rules)
            yield pd.Series([[{"kind": rules[n].kind, "start": a, "end": b} for a, b, n in f] for f in found])

    return docs.select("doc_id", search("text").alias("secrets"))
