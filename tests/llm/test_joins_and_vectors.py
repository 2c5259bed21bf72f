"""The shingle-set join, clustering and whitening against brute force on small made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import centroids, jaccard, whitening
from starload.operators.components import connected_components

TEXT_SCHEMA = "doc_id long, text string, key long, n long, family string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=3)) for _ in range(n)]


def edited(words: list[str], seed: int, edits: int) -> str:
    draw, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"w{draw.randrange(10**6)}"
    return " ".join(out)


def brute_sets(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def brute_groups(rows: list[tuple]) -> list[tuple]:
    """(doc_id, set size, smallest doc_id reachable) of each row."""
    sets = [brute_sets(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)]


def joined(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, 2, "own") for i, t in rows], TEXT_SCHEMA).repartition(3)
    return sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=repr)


def test_similar_documents_equal_brute_force(spark):
    texts = [None, "", " \n ", "one", "ONE", "one two three", "a b c d", "a b c d e", "ÉCOLE école x y"]
    # Copies with few and with many edits around the limit, at sizes from a few words to hundreds.
    for seed, size in enumerate([5, 8, 10, 14, 25, 40, 80, 150, 300, 600]):
        base = prose(seed, size)
        texts += [" ".join(base), " ".join(base).upper(), " ".join(base + ["more"]), " ".join(base[1:])]
        texts += [edited(base, s, max(1, size * s // 200)) for s in range(1, 9)]
    rows = list(enumerate(texts, 100)) + [(120, texts[20]), (None, texts[30]), (None, None)]
    assert joined(spark, rows) == sorted(brute_groups(rows), key=repr)


def test_chains_at_the_limit_are_followed(spark):
    words = prose(50, 120)
    rows = [(n, " ".join(words[3 * n:3 * n + 60])) for n in range(20)]
    found = joined(spark, rows)
    assert found == sorted(brute_groups(rows), key=repr)
    assert {c for _, _, c in found} == {0}


def test_large_families_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    base = prose(7, 100)
    rows = [(n, edited(base, n, n % 7)) for n in range(90)]
    assert joined(spark, rows) == sorted(brute_groups(rows), key=repr)


def test_join_of_an_empty_table(spark):
    assert joined(spark, []) == []


@pytest.mark.parametrize("percent", [50, 70, 85, 95])
def test_similar_sets_share_a_signature(percent):
    parts, draw = jaccard.Parts(percent), np.random.default_rng(percent)
    for size in [*range(1, 40), 100, 999, 5000]:
        for _ in range(30):
            a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
            swapped = draw.integers(0, size * (100 - percent) // 100 + 1)
            b = np.unique(np.concatenate([a[draw.permutation(size)[swapped:]], draw.integers(0, 1 << 63, draw.integers(0, swapped + 2), dtype=np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if len(a) and len(b) and 100 * shared >= percent * (len(a) + len(b) - shared) and shared < max(len(a), len(b)):
                assert set(parts.signatures(a)) & set(parts.signatures(b))


def test_common_passages_do_not_tie_families_together(spark):
    # Texts made up for the test: different ones that all end with the same long notice.
    notice = " ".join(prose(999, 150))
    docs = spark.createDataFrame([(n, " ".join(prose(1000 + n, 150)) + " " + notice) for n in range(300)], "doc_id long, text string")
    families = connected_components(jaccard._agreeing(jaccard._signatures(docs, 4, 85)))
    largest = families.groupBy("root").count().agg(F.max("count")).first()[0]
    assert (largest or 0) < 100


@pytest.mark.parametrize("percent", [50, 85, 95])
def test_similar_sets_keep_a_common_signature(percent):
    parts, draw = jaccard.Parts(percent), np.random.default_rng(percent)
    for size in [*range(2, 60), 200, 999]:
        a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        for swapped in range(size * (100 - percent) // 100 + 1):
            b = np.unique(np.concatenate([a[draw.permutation(size)[swapped:]], draw.integers(0, 1 << 63, swapped // 2, dtype=np.uint64)]))
            shared = len(np.intersect1d(a, b))
            if 100 * shared < percent * (len(a) + len(b) - shared) or shared == max(len(a), len(b)):
                continue
            # Signatures that both have are the commonest, in an order of their own.
            signed = [list(zip(*map(np.ndarray.tolist, parts.spared_signatures(s)))) for s in (a, b)]
            both = {s for s, _ in signed[0]} & {s for s, _ in signed[1]}
            kept = []
            for side in signed:
                order = sorted(side, key=lambda x: (x[0] not in both, x[0]))
                kept.append({s for cut in {c for _, c in side} for s, _ in [x for x in order if x[1] == cut][cut % 65_536:]})
            assert kept[0] & kept[1]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own", 5) for i, v in rows], VECTOR_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_vectors():
    draw = np.random.default_rng(3)
    rows = [(i, [float(np.float32(v)) for v in draw.normal(i % 5, 1, 6)]) for i in range(200)]
    rows += [(200, rows[0][1]), rows[7], rows[7]]                            # equal vectors and repeated rows
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0] * 7), (304, [None] + [1.0] * 5),
             (305, [float("nan")] + [1.0] * 5), (306, [float("inf")] * 6), (307, [1e30] * 6)]
    return rows


def brute_clusters(rows, dims, count, rounds):
    kept = [(i, [min(1 << 25, max(-(1 << 25), int(np.floor(1024 * v)))) for v in vector]) for i, vector in rows
            if vector is not None and len(vector) == dims and all(v is not None and np.isfinite(v) for v in vector)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    places = [vector for _, vector in kept[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(vector, p)), n) for n, p in enumerate(places)) for _, vector in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(places)):
            members = [vector for (_, vector), (_, cluster) in zip(kept, found) if cluster == n]
            if members:
                places[n] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, cluster, distance, places[cluster]) for (i, _), (distance, cluster) in zip(kept, assign()))


def test_clusters_equal_brute_force(spark, odd_vectors):
    found = centroids.cluster_vectors(vectors(spark, odd_vectors), dims=6, clusters=8, rounds=4)
    assert sorted(map(tuple, found.collect())) == brute_clusters(odd_vectors, 6, 8, 4)


def test_fewer_vectors_than_clusters_and_none(spark, odd_vectors):
    few = odd_vectors[:3] + odd_vectors[-8:-1]
    found = centroids.cluster_vectors(vectors(spark, few), dims=6, clusters=8, rounds=3)
    assert sorted(map(tuple, found.collect())) == brute_clusters(few, 6, 8, 3)
    assert centroids.cluster_vectors(vectors(spark, []), dims=6).collect() == []


def test_ties_go_to_the_first_centroid():
    cluster, distance = centroids.nearest(np.array([[0, 0], [3, 3]]), np.array([[1, 0], [0, 1], [0, -1], [3, 3], [3, 3]]))
    assert cluster.tolist() == [0, 3] and distance.tolist() == [1, 0]


def test_components_are_eigenvectors():
    draw = np.random.default_rng(5)
    for values in [[3.0], [1, 1, 1], [5, 5, 2, 2, 2, 0], list(np.geomspace(1e-9, 1e3, 40)), [0, 0], list(range(64))]:
        turn, _ = np.linalg.qr(draw.normal(size=(len(values),) * 2))
        matrix = turn @ np.diag(values) @ turn.T
        found, directions = whitening.principal_components((matrix + matrix.T) / 2)
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(1, *values))
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ directions, directions * found, atol=1e-11 * max(1, *values))


def test_whitened_vectors_equal_a_dense_solution(spark, odd_vectors):
    rows = [r for r in odd_vectors if r[0] != 307]
    found = whitening.whiten_vectors(vectors(spark, rows), components=4).collect()
    usable = [(i, [int(np.floor(256 * v)) for v in x] + [0] * (7 - len(x))) for i, x in rows
              if x is not None and all(v is not None and np.isfinite(v) for v in x)]
    fit = np.array(sorted({tuple(x) for _, x in usable}))
    n, mean = len(fit), fit.mean(axis=0)
    covariance = (fit - mean).T @ (fit - mean) / n
    values, directions = np.linalg.eigh(covariance)
    expected = {i: (x, (np.array(x) - mean) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])) for i, x in usable}
    assert len(found) == 4 * len(usable)
    signs = {}
    for r in found:
        x, white = expected[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, fit.sum(axis=0).tolist()))
        assert abs(r["explained"] - values[::-1][r["component"] - 1] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9
        assert abs(abs(r["whitened"]) - abs(white[r["component"] - 1])) < 1e-7
        if abs(r["whitened"]) > 1e-3:
            signs.setdefault(r["component"], set()).add(np.sign(r["whitened"] * white[r["component"] - 1]))
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance_or_rows(spark):
    assert whitening.whiten_vectors(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    assert whitening.whiten_vectors(vectors(spark, [(1, None)])).collect() == []
    line = whitening.whiten_vectors(vectors(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (3, [1e30, 0.0])])).collect()
    assert {r["component"] for r in line} == {1, 2} and len(line) == 6
