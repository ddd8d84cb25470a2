"""Text operators against brute force, on small rows made up for the tests:
NULLs, empty texts, repeated rows, ties, and columns with clashing names."""

import random
import re

import pytest

from tablewright.llm import decontaminate, language, lines, mixing, near_duplicates, repeats, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"
WORDS = "ash birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew alder beech".split()


def prose(seed: int, n: int) -> str:
    """Made-up text: a repeatable walk over a few words."""
    out, x = [], seed * 7919 + 1
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 12) % len(WORDS)] + str((x >> 20) % 50))
    return " ".join(out)


@pytest.fixture(scope="module")
def rows():
    base, shared = prose(1, 300), prose(99, 40)
    out = [(k, prose(k, 60) + "\n" + shared + "\n" + prose(k + 50, 30), "en", f"s{k % 3}", 1, "x") for k in range(1, 12)]
    out += [(20, base, "en", "s1", 1, "x"), (21, base, "en", "s1", 1, "x"), (22, base + " tail", "en", None, 1, "x")]
    out += [(30, None, None, None, None, None), (31, "", "en", "s1", 0, None), (32, "?! 12", None, "s2", 5, None), (33, "Eins", "de", "s2", 4, None)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for doc, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = repeats.remove_repeats(docs, ["doc_id"]).select("doc.doc_id", "n_words", "n_removed", "kept").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected
    assert sum(e[1] for e in expected.values()) > 600


def test_a_common_passage_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 16_000)
    shared = prose(99, 40)
    texts = {k: f"{prose(k + 100, 30)} before{k} {shared} after{k} {prose(k + 5000, 30)}" for k in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs, ["doc_id"]).collect()}
    assert got == {k: 40 if k else 0 for k in texts}

    common = repeats.common_runs(docs.select(docs.text.cast("binary").alias("text")), 20)
    edge = {}  # how many documents send windows across the passage's edge by the same minimiser
    for text in texts.values():
        words, _ = repeats.word_hashes(text.encode())
        for m in set(repeats.minimisers(words, 20, common)[12:31].tolist()):
            edge[m] = edge.get(m, 0) + 1
    assert max(edge.values()) < 20


def test_equal_rows_do_not_remove_each_other(spark):
    twice = spark.createDataFrame([(1, prose(1, 30))] * 2, "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(twice, ["doc_id"]).collect()] == [0, 0]


def test_repeated_lines_match_brute_force(docs, rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    expected = {}
    for doc, text, *_ in rows:
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        expected[doc] = kept
    got = lines.with_dropped_lines(docs, lines.repeated_line_bitmaps(docs), ["doc_id"]).select("doc.doc_id", "kept").collect()
    assert {r[0]: r[1] for r in got} == expected


def test_contamination_spans_and_short_items(spark):
    item = " ".join(f"w{k}" for k in range(15))
    docs = spark.createDataFrame([(1, f"Intro. {item.upper()}! End", "c"), (2, "yes, Sir", "c"), (3, None, "c")], "doc_id long, text string, found string")
    items = spark.createDataFrame([(7, item), (8, "yes sir"), (9, None), (None, "end")], "item_id long, text string")
    for block in (32 << 20, 1):  # one automaton, or one for each item
        got = {r["doc"]["doc_id"]: r["found"] for r in decontaminate.find_contamination(docs, items, ["doc_id", "found"], block_bytes=block).collect()}
        assert (got[1]["n_hit"], got[1]["items"], got[1]["n_words"]) == (16, ["7"], 17)
        assert got[1]["spans"][0]["start"] == 7
        assert (got[2]["n_hit"], got[2]["items"], got[3]["n_words"]) == (2, ["8"], 0)


def test_language_by_profile(spark):
    train = [(1, "the quick brown fox jumps over the lazy dog and the hen", "en"), (2, "der schnelle braune fuchs springt über den faulen hund", "de"), (3, None, "de")]
    profiles = language.language_profiles(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "the dog and the fox"), (2, "der hund und der fuchs"), (3, None), (4, "12 ?!"), (5, "")], "doc_id long, text string")
    got = {r["doc"]["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, profiles, ["doc_id"]).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_short_texts_of_large_scripts_keep_their_language(spark):
    rng = random.Random(1)
    signs = [chr(0x4E00 + k) for k in range(3000)]
    weights = [1 / (k + 10) for k in range(3000)]
    # Random characters, made up for the test.
    rows = [(k, "".join(rng.choices(signs, weights, k=30)), "zh") for k in range(300)] + [(k, prose(k, 20), "en") for k in range(300, 320)]
    rows += [(900, "".join(rng.choices(signs, weights, k=30)), None), (901, "несколько слов другого письма", None), (902, "12 ?!", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*range(320), 900}


def test_near_duplicates_match_brute_force(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {doc: shingles(text) for doc, text, *_ in rows}
    expected = {d: min((o for o in sets if sets[o] and len(sets[o] & s) >= 0.8 * len(sets[o] | s)), default=d) for d, s in sets.items()}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == expected
    assert got[22] == got[21] == 20
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_repeated_phrases_do_not_hide_near_duplicates(spark):
    rows = []
    for k in range(20):
        text = prose(1000 + k, 204)
        rows += [(2 * k, text), (2 * k + 1, text + " one two three four five" * 100)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k - k % 2 for k in range(40)}


def test_one_row_of_each_class_is_kept(spark):
    a, b, c = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, a), (1, a), (1, a + " tail"), (2, b), (2, a + " end"), (None, c), (None, c + " tail"), (None, c), (3, "?!"), (3, "?!"), (4, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:20]) for r in kept) == [(0, c[:20]), (1, a[:20]), (2, b[:20]), (3, "?!"), (4, "")]


def test_large_buckets_lose_no_similar_pair(spark):
    rng = random.Random(3)
    base = list(range(200))
    sets = [base] + [base[k % 9 :] + [1000 + k] for k in range(30)]  # close to the centre
    for k in range(15):  # alike, but too far from the centre; then far from all
        own = rng.sample(base, 165) + list(range(2000 + 50 * k, 2030 + 50 * k))
        sets += [own, own[3:], rng.sample(base, 165) + list(range(5000 + 50 * k, 5030 + 50 * k))]
    label = [0 if k < 31 else k for k in range(len(sets))]
    members = spark.createDataFrame([(7, k, near_duplicates.SMALL + 1, -k, label[k]) for k in range(len(sets))], "band long, copy int, n long, meets long, label int")
    shingles = spark.createDataFrame(list(enumerate(sets)), "copy int, shingles array<int>")
    got = {frozenset((r["copy"], r["centre"])) for r in near_duplicates._large_bucket_pairs(members, shingles, 0.8).collect()}
    similar = {
        frozenset((i, j))
        for i, x in enumerate(map(set, sets)) for j, y in enumerate(map(set, sets[:i]))
        if label[i] != label[j] and len(x & y) >= 0.8 * len(x | y)
    }
    assert len(similar) >= 15
    assert similar <= got
    assert len(got) < 10 * len(similar)


def test_buckets_of_one_class_list_a_text_once(spark):
    rng = random.Random(5)
    base = list(range(200))
    sets = [base, base[:198] + [900, 901]]  # the centres of two buckets, in one class
    sets += [base[4:] + [1000 + k for k in range(4)]]  # not known to be similar to the first centre yet
    for k in range(6):
        own = rng.sample(base, 165) + list(range(2000 + 50 * k, 2030 + 50 * k))
        sets += [own, own[3:]]
    label = [0, 0, *range(2, len(sets))]
    rows = [(7, k, -k) for k in range(len(sets)) if k != 2] + [(8, k, -k) for k in range(1, len(sets))]
    members = spark.createDataFrame([(band, k, near_duplicates.SMALL + 1, meets, label[k]) for band, k, meets in rows], "band long, copy int, n long, meets long, label int")
    shingles = spark.createDataFrame(list(enumerate(sets)), "copy int, shingles array<int>")
    stored = {}
    pairs = near_duplicates._large_bucket_pairs(members, shingles, 0.8, lambda df, name: stored.setdefault(name, df))
    got = {frozenset((r["copy"], r["centre"])) for r in pairs.collect()}
    assert {frozenset((k, k + 1)) for k in range(3, len(sets), 2)} | {frozenset((0, 2))} <= got
    assert stored["differences"].count() == len(sets)


def test_mix_meets_targets(spark):
    rows = [(k, " ".join(["w"] * (1 + k * 37 % 90)), ["a", "b", "c", None][k % 4]) for k in range(400)] + [(900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, ["doc_id", "source"]).collect()
    assert len(got) == 401
    for source in ("a", "b", "c", None):
        own = [r for r in got if r["doc"]["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 10
        assert all(0 <= r["copies"] <= 3 for r in own)
    assert abs(sum({r["doc"]["source"]: r["target"] for r in got}.values()) - sum(r["size"] for r in got)) < 1


def test_shards_keep_their_limit(spark):
    rows = [(k, "x" * (k % 50 + 1)) for k in range(500)] + [(900, "y" * 900)] + [(901, "z" * 10)] * 300 + [(902, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], limit=500).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes.setdefault(r["shard"], []).append(r["bytes"])
    assert all(sum(s) <= 500 or len(s) == 1 for s in sizes.values())


def test_equal_rows_fill_shards_up_to_the_limit(spark):
    rows = [(1, "z" * 10) if k % 12 == 0 else (k + 10, "x") for k in range(6000)]
    rows += [(2, "y" * 300)] * 5 + [(3, "w" * 900)] * 2 + [(4, "v" * 900)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), ["doc_id"], limit=500).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault((r["shard"], r["shard_bytes"]), []).append(r)
    assert len({s for s, _ in shards}) == len(shards)
    for (_, size), own in shards.items():
        assert sum(r["bytes"] for r in own) == size
        assert size <= 500 or len(own) == 1
    assert len({r["shard"] for r in got if r["doc"]["doc_id"] == 1}) <= 12


def test_texts_with_changes_of_their_own_are_not_paired(spark):
    rng = random.Random(4)
    base = list(range(200))
    # Copies of a text that is not among them, each with changes at random places.
    sets = [sorted(rng.sample(base, 175)) + [1000 * k + i for i in range(25)] for k in range(1, near_duplicates.SMALL + 10)]
    members = spark.createDataFrame([(7, k, len(sets), -k, k) for k in range(len(sets))], "band long, copy int, n long, meets long, label int")
    shingles = spark.createDataFrame(list(enumerate(sets)), "copy int, shingles array<int>")
    assert near_duplicates._large_bucket_pairs(members, shingles, 0.8).count() < len(sets)
