"""The document operators against brute force, exact round trips and held-out accuracy on small made-up rows."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starload.llm import (decontamination, language, packing, passages, quality_rules, secrets, sharding, simhash,
                          surrogates, toxicity)
from starload.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard int, start long"


def prose(seed: int, n: int, syllables: str = "an er th in on ti re ed st ha ou nd") -> str:
    draw, parts = random.Random(seed), syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty, blank, very long, equal and repeated texts; a repeated row; columns named like results."""
    texts = [None, "", " \n\t ", "one", "ONE", prose(1, 60), prose(1, 60), prose(1, 60) + " more", prose(2, 30_000),
             "ÉCOLE école 数据 İ x", "a\x1fb\x85c", "|||| ####", "<|endoftext|> it's 12"]
    rows = [(i, t, [None, "en", "fr"][i % 3], None if i % 4 == 0 else f"s{i % 2}", len(t or ""), "own", 7, 9)
            for i, t in enumerate(texts)]
    return rows + [rows[5], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints: dict, distance: int) -> dict:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_near_duplicates_match_brute_force(odd, odd_rows):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows)
    prints = {r[0]: brute_fingerprint(r[1]) for r in odd_rows if r[0] is not None}
    group = brute_components(prints, 2)
    for r in rows:
        if r["doc_id"] is not None:
            assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
            assert r["component_id"] == group[r["doc_id"]]


@pytest.mark.parametrize("shard_size", [4096, 4])
def test_links_connect_what_brute_force_connects(spark, shard_size):
    draw = random.Random(3)
    prints = set()
    for _ in range(12):
        x = draw.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            x ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
    signed = {x - (1 << 64) if x >> 63 else x for x in prints}
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.links(df, 2, shard_size)).collect()}
    want = brute_components({x: x & simhash.FULL for x in signed}, 2)
    assert {x: roots.get(x, x) for x in signed} == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(101)} | {i: 200 for i in range(200, 260)}


def test_one_document_of_each_group_stays(odd):
    kept = {r["doc_id"] for r in simhash.keep_one_per_component(odd).collect()}
    assert {0, 3, 5, 8} <= kept and not {1, 2, 4, 6} & kept


def test_rows_with_equal_or_no_ids_are_told_apart(spark):
    a, b, c = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(5, a), (5, a), (5, b), (3, a), (None, c), (None, c), (None, b)]
    kept = simhash.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (5, b), (None, c)], key=str)


def test_contamination_matches_brute_force(spark, odd, odd_rows):
    items = [(1, prose(1, 14)), (1, prose(1, 14)), (2, "ONE"), (3, None), (4, ""), (5, "École"), (6, prose(2, 12).upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        tokens = words(text)
        size = min(10, len(tokens))
        for i in range(len(tokens) - size + 1 if tokens else 0):
            windows.setdefault(tuple(tokens[i:i + size]), set()).add(str(item))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(odd, benchmark).collect()}
    for doc_id, text, *_ in odd_rows:
        tokens, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(tokens) - size + 1):
                if items_here := windows.get(tuple(tokens[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        assert got[doc_id] == (len(tokens), len(hit), sorted(found)), doc_id
    kept = decontamination.drop_contaminated(odd, benchmark)
    assert kept.columns == odd.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, v in got.items() if not v[1]}


def test_packing_gives_the_tokenizers_ids_and_full_sequences(odd, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd, path, size=512).toPandas()
    for doc_id, text, *_ in odd_rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = pieces[pieces.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        if doc_id is not None:
            assert b"".join(own.ids) == ids.tobytes()
            assert own.ids_crc32.tolist() == [zlib.crc32(ids[i:i + 512].tobytes()) for i in range(0, len(ids), 512)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 512
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 512)


def test_packed_corpus_holds_the_tokens(spark):
    docs = spark.createDataFrame([(1, prose(4, 5000)), (2, "It's one"), (3, None)], "doc_id long, text string")
    tokenizer = packing.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values("piece")
    for doc_id, text in docs.collect():
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == doc_id].ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_fullest_combination_matches_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        left = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(4)}
        room = draw.randint(0, 60)
        sums = {0}
        for length, n in left.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest(room, sorted(left, reverse=True), left)
        assert all(k <= left[length] for length, k in chosen.items())
        assert sum(length * k for length, k in chosen.items()) == max(s for s in sums if s <= room)


def test_shards_follow_the_curve_over_whole_values(spark):
    # Sources made up for the test: they differ only after a long common part.
    sources = [None, "", "common_crawl_dump_2021", "common_crawl_dump_2023", "common_crawl_dump_2023b", "wiki"]
    rows = [(i, "text", sources[i % 6], i * 37 % 240) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = sharding.hilbert_shards(docs.repartition(5), ["source", "n_chars"], shards=6, bits=2).collect()

    def cells(values):
        ordered = sorted(values)
        ends = [ordered[-(-len(ordered) * i // 4) - 1] for i in (1, 2, 3)]
        return [sum(v > end for end in ends) for v in values]

    curve = sharding.curve_positions(2, 2)
    places = [curve[a * 4 + b] for a, b in zip(cells([r[2] or "" for r in rows]), cells([r[3] for r in rows]))]
    in_order = [places[r["doc_id"]] for r in sorted(found, key=lambda r: (r["shard"], r["slot"]))]
    assert in_order == sorted(places) and len(set(places)) == 16


def test_shards_are_runs_of_equal_length(odd, odd_rows):
    rows = sharding.hilbert_shards(odd, ["source", "lang", "n_chars"], shards=4, bits=2).collect()
    assert len(rows) == len(odd_rows)
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == {0, 1, 2, 3} and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_curve_steps_to_a_neighbour_each_time():
    for dimensions, bits in ((2, 3), (3, 2), (4, 1)):
        cells = np.argsort(sharding.curve_positions(dimensions, bits))
        places = np.array([[c >> bits * d & (1 << bits) - 1 for d in range(dimensions)] for c in cells])
        assert (np.abs(np.diff(places, axis=0)).sum(axis=1) == 1).all()


def test_secrets_match_plain_search(spark):
    # All credentials here are made up for the test.
    texts = ["token = \"" + "0a" * 20 + "\" and PASSWORD:abc", "x AKIA" + "Q7" * 10 + " AKIAQ", "api-key=abcdefg api_key='abcdefg'",
             "é" * 5 + " secret=zzzzzzzz", None, "", "f" * 23 + " " + "f" * 24, "ghp_" + "a1" * 20, "no toke n here",
             "-----BEGIN RSA PRIVATE KEY-----", "postgres://me:pass1@host/db"]
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        want = sorted((m.start(), n, m.end()) for n, rule in enumerate(rules)
                      for m in re.finditer(rule.pattern, texts[r["doc_id"]] or "", rule.flags)
                      if m.end(rule.group) - m.start(rule.group) >= rule.min_length)
        assert [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] == [(a, rules[n].kind, b) for a, n, b in want]
    assert sum(len(r["secrets"]) for r in rows) >= 10


def test_secrets_of_a_megabyte_without_a_space_take_one_pass(spark):
    texts = ["https://x/ " + "a" * 1_000_000, "a." * 500_000 + "://", "https://u:" + "p" * 1_000_000, "a" * 1_000_000 + "://u:pass@h"]
    began = time.monotonic()
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: [s["kind"] for s in r["secrets"] if s["kind"] != "hex"] for r in rows} == {0: [], 1: [], 2: [], 3: ["url_password"]}
    assert time.monotonic() - began < 60


def test_url_passwords_of_any_length_and_without_user(spark):
    # All credentials here are made up for the test.
    texts = ["https://oauth2:" + "x7" * 50 + "@git.test/a.git", "redis://:secret9@cache.test", "http://" + "u" * 90 + ":abc@h.test"]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), secrets.MORE_RULES).collect()
    assert [[s["kind"] for s in r["secrets"]] for r in rows] == [["url_password"]] * 3


def test_surrogates_are_distinct_consistent_and_in_form(spark):
    # All people, addresses and numbers here are made up for the test.
    texts = ["Write to Jo.Doe7@corp.test or jo.doe7@CORP.test, not ann@corp.test.", "Call +1 (212) 555-0199 or +1 212 555 0199.",
             "Card 4111 1111 1111 1111 at 10.1.2.3", "Mrs. Anna Schmidt met Mr. Schmidt and Frau Anna Weber", None, "", "Nothing, 3.5 here",
             "Card 4111111111111111 at 10.1.2.4", "Госпожа Анна Петрова"]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, said string")
    rows = {r["doc_id"]: r for r in surrogates.replace_entities(df, "key", "n").collect()}
    new = {i: r["text"] for i, r in rows.items()}
    assert [new[i] for i in (4, 5, 6)] == [None, "", "Nothing, 3.5 here"] and all(r["said"] == "own" for r in rows.values())
    mails = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert mails[0] == mails[1] != mails[2] and re.match(r"[a-z]{2}\.[a-z]{3}\d@", mails[0])
    phones = re.findall(r"\+\d[ (\d)-]+\d", new[1])
    assert re.fullmatch(r"\+\d \(\d{3}\) \d{3}-\d{4}", phones[0]) and len({re.sub(r"\D", "", p) for p in phones}) == 1
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new[2])[0].replace(" ", "")
    assert card in new[7] and card != "4111111111111111"
    assert sum(int(c) if i % 2 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(card)) % 10 == 0
    words = new[3].replace(".", "").split()
    assert words[0] == "Mrs" and words[2] == words[5] != words[9] and words[1] == words[8] in surrogates.GIVEN["female", "latin"]
    assert "Schmidt" not in new[3] and re.fullmatch(r"Госпожа [а-яА-Я]+ [а-яА-Я]+", new[8])


def test_whole_names_later_mentions_and_european_phones_are_replaced(spark):
    # All people and numbers here are made up for the test.
    texts = ["Mrs. Anna Maria Schmidt spoke. Then Schmidt left in Schmidt's car, and SCHMIDT slept.", "Mr. J. Smith and Frau Dr. Eva von der Linde",
             "+49 30 1234567", "01 23 45 67 89", "+15552355254", "612 34 56 78", "030 1234567", "On 01.02.2020 Schmidt paid 1200 of 2021"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in surrogates.replace_entities(df, "key", "n").collect()}
    new = [rows[i]["text"] for i in range(len(texts))]
    found = re.fullmatch(r"Mrs\. (\S+) (\S+) (\w+) spoke\. Then (\w+) left in (\w+)'s car, and (\w+) slept\.", new[0]).groups()
    assert len({w.lower() for w in found[2:]}) == 1 and not {"Anna", "Maria", "Schmidt"} & set(found)
    assert re.fullmatch(r"Mr\. (?:[A-Z]\.)+ \w+ and Frau Dr\. \S+ von der \w+", new[1])
    assert not re.search(r"J\. |Smith|Eva|Linde", new[1])
    for was, now in zip(texts[2:7], new[2:7]):
        assert now != was and re.sub(r"\d", "0", now) == re.sub(r"\d", "0", was)
    assert new[7] == texts[7] and [rows[i]["n"] for i in (0, 1, 2, 7)] == [4, 2, 1, 0]


def test_texts_without_letters_have_no_language():
    known = language.compressors({"aa": b"an er th in", "bb": b"qua zo vel"})
    assert all(language.smallest(t, known)[0] == "und" for t in (None, "", "12 _", "½ ²", "①", "#٣"))
    assert language.smallest("½ an er", known)[0] == "aa"


def test_ordinary_numbers_and_words_stay(spark):
    texts = ["12.345.678 Einwohner", "Years 2019 2020 2021", "ISBN 978-3-16-148410-0", "| 120 | 4500 | 3999 |", "Sr Engineer Position",
             "at 12:30:45", "std::max", "1200 3400 5600 units", "a..b@ c@d"]
    rows = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key", "n").collect()
    assert {r["doc_id"]: r["text"] for r in rows} == dict(enumerate(texts))


def test_titles_without_gender_and_official_numbers_are_replaced(spark):
    # All people and numbers here are made up for the test.
    said = ["Schmidt", "Weber", "123-45-6789", "2001:db8::ff00:42:8329", "DE89 3704 0044 0532 0130 00", "212-555-0199", "x.y.z@a-b.c.example"]
    texts = ["Dr. Schmidt", "Prof. Weber", *said[2:]]
    rows = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key", "n").collect()
    assert all(said[r["doc_id"]] not in r["text"] and r["n"] == 1 for r in rows)


def test_crowded_numbers_still_get_distinct_surrogates(spark):
    numbers = spark.range(90).selectExpr("'phone' AS kind", "lpad(id, 2, '0') AS identity")
    given = [r["surrogate"] for r in surrogates.surrogate_table(numbers, "key").collect()]
    assert len(set(given)) == len(given) == 90


def test_megabytes_without_a_space_are_searched_in_one_pass(spark):
    texts = ["a." * 500_000 + "12", "a" * 1_000_000, "a@" + "b." * 500_000, "1" * 1_000_000, "Dr. " + "Ab" * 500_000 + " 12", ":" * 10**6 + "12"]
    began = time.monotonic()
    rows = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").collect()
    assert len(rows) == len(texts) and {r["text"] for r in rows if r["doc_id"] in (0, 1, 3)} == {texts[0], texts[1], texts[3]}
    assert time.monotonic() - began < 60


def test_surrogates_that_clash_are_drawn_anew(spark):
    names = spark.createDataFrame([("female", f"name{i}") for i in range(60)], "kind string, identity string")
    given = [r["surrogate"] for r in surrogates.surrogate_table(names, "key").collect()]
    assert len(given) == len(set(given)) == 60


def test_counts_match_plain_definitions():
    for text in (None, "", "a b\na b\n\na b", prose(1, 40) + "\n" + prose(1, 12) + " #x |y", "is " * 30, "ÉÀ x\u0085y"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality_rules.text_counts(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def labelled(spark):
    """Ordinary text in two invented languages; every third text is symbols, every fifth holds an invented insult."""
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        text = prose(i, 60, "an er th in on ti" if i % 2 else "qua zo vel mi pra lu")
        bad, toxic = i % 3 == 0, i % 5 == 0
        text = " | ".join(text.split()) if bad else text
        text = text.replace(" ", " grumbo ", 2) if toxic else text
        rows.append((i, text, lang, int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").cache()


def test_models_predict_held_out_rows(labelled):
    learn = F.col("doc_id") % 4 != 1
    truth = {r["doc_id"]: r for r in labelled.collect()}
    docs, labels = labelled.select("doc_id", "text", "lang"), labelled.select("doc_id", "quality", "toxic")
    held = [i for i in truth if i % 4 == 1]

    def right(rows, column, predicted):
        by_id = {r["doc_id"]: predicted(r) for r in rows.collect()}
        return sum(by_id[i] == truth[i][column] for i in held) / len(held)

    assert right(toxicity.with_toxicity(docs, labels, learn), "toxic", lambda r: int(r["score"] >= 0.7)) >= 0.95
    assert right(passages.quality_scores(docs, labels, learn), "quality", lambda r: r["predicted"]) >= 0.95
    assert right(language.identify_languages(docs, learn), "lang", lambda r: r["lang_pred"]) >= 0.95
    assert right(quality_rules.apply_quality_rules(docs, labels), "quality", lambda r: int(r["kept"])) >= 0.95
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, labels, learn).collect()} <= set(truth)


def test_every_letter_sequence_keeps_its_own_ratio(spark):
    draw = random.Random(8)
    said = [("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)), n % 2) for n in range(3000)]
    docs = spark.createDataFrame(said, "text string, toxic int")
    counts = toxicity.spelling_counts(docs, F.col("toxic"), F.lit(0)).cache()
    ratios = toxicity.word_ratios(toxicity.vocabulary(docs), {"ratio": toxicity.spelling_model(counts, F.col("t0"), F.col("o0"))})
    seen, follow, before, after = {}, {}, {}, {}
    for word, toxic in said:
        for end in range(2, 12):
            gram = f"^{word}$"[max(0, end - 5):end]
            seen.setdefault(gram, [0, 0])[toxic] += 1
    for gram, n in seen.items():
        follow.setdefault(gram[:-1], []).append(n)
        tail, weight = (gram, sum(n)) if gram[0] == "^" else (gram[1:], 1)
        before[tail] = before.get(tail, 0) + weight
        after[tail[:-1]] = after.get(tail[:-1], 0) + weight

    def chance(gram, toxic):
        total, kinds = sum(n[toxic] for n in follow[gram[:-1]]), sum(n[toxic] > 0 for n in follow[gram[:-1]])
        tail = gram if gram[0] == "^" else gram[1:]
        return max(seen[gram][toxic] - 0.75, 0) / max(total, 1) + (0.75 * kinds / total if total else 1) * before[tail] / after[tail[:-1]]

    for r in ratios.collect():
        grams = [f"^{r['word']}$"[max(0, end - 5):end] for end in range(2, 12)]
        assert r["ratio"] == pytest.approx(sum(np.log(chance(g, 1) / chance(g, 0)) for g in grams), abs=1e-4)


def test_scores_are_the_same_however_few_words_tasks_hold(labelled, monkeypatch):
    docs, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
    want = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, labels, F.lit(True)).collect()}
    monkeypatch.setattr(toxicity, "KNOWN_SEQUENCES", 0)
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 20)
    got = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, labels, F.lit(True)).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_scores_are_defined_for_odd_rows_and_empty_tables(odd, empty, labelled):
    labels = labelled.select("doc_id", "quality", "toxic")
    everyone = F.lit(True)
    for docs in (odd, empty):
        n = docs.count()
        scored = toxicity.with_toxicity(docs, labels, everyone).collect()
        graded = passages.quality_scores(docs, labels, everyone).collect()
        assert len(scored) == len(graded) == n and all(0 <= r["score"] <= 1 for r in [*scored, *graded])
        named = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, everyone).collect()}
        assert all(named[i] == "und" for i in (0, 1, 2, 11) if n)
        assert quality_rules.apply_quality_rules(docs, labels).filter("kept is null").count() == 0
        assert toxicity.drop_toxic(docs, labels, everyone).columns == docs.columns


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (simhash.near_duplicates(empty), decontamination.contamination(empty, benchmark), secrets.find_secrets(empty),
                   sharding.hilbert_shards(empty), surrogates.replace_entities(empty, "key"), packing.pack_documents(empty, path)):
        assert result.count() == 0
