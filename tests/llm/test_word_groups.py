"""Near-duplicate sets, collocations and spelling variants against brute force over texts made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from transitlake.llm import minhash, phrases, spelling


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def lowest_reachable(count, links):
    """Smallest number that a chain of links reaches from each of ``count`` numbers."""
    parent = list(range(count))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(count)]


@pytest.mark.parametrize(("few", "many", "block"), [(32, 4096, 512), (1, 4096, 20), (1, 8, 20)])
def test_near_duplicates_link_all_similar_sets(spark, monkeypatch, few, many, block):
    for name, value in (("FEW", few), ("MANY", many), ("BLOCK", block)):
        monkeypatch.setattr(minhash, name, value)
    rnd = random.Random(5)
    words = [f"w{k}" for k in range(400)]

    def edited(text, times):
        text = list(text)
        for _ in range(times):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        return text

    base, passage = rnd.choices(words, k=120), rnd.choices(words, k=60)
    texts = [edited(base, rnd.randint(0, 4)) for _ in range(80)] + [passage + rnd.choices(words, k=rnd.randint(5, 60)) for _ in range(80)]
    texts += [edited(first, k) for first in (rnd.choices(words, k=rnd.randint(3, 60)) for _ in range(30)) for k in range(3)]
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "a b", "A  b", "a", "x y z", "x y z w"] * 2
    rnd.shuffle(texts)

    def shingles(text):
        found = lower(text).split()
        return {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()

    sets = [shingles(t) for t in texts]
    near = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, key string"), 4, 80).collect()
    expected = lowest_reachable(len(sets), near)
    assert sorted(map(tuple, found)) == [(k, len(sets[k]), expected[k], expected[k] == k) for k in range(len(sets))]


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    """Sets of one bucket that have no other bucket in common, each with one near set and a passage that all share."""
    for name, value in (("FEW", 1), ("MANY", 8)):
        monkeypatch.setattr(minhash, name, value)
    sets = {2 * k + side: [*range(50), *range(1000 * (k + 1), 1000 * (k + 1) + 40), -2 * k - side - 1] for k in range(30) for side in (0, 1)}
    mixed = spark.createDataFrame([(v, 1, v, 0) for v in sets], "vertex long, key long, component long, low long")
    sketches = spark.createDataFrame([(v, len(s), [0] * minhash.DIGEST) for v, s in sets.items()], "vertex long, n_shingles long, digest array<long>")
    shingles = spark.createDataFrame(list(sets.items()), "vertex long, shingles array<long>")
    groups = mixed.select("vertex", "component").limit(0)
    found = minhash.cross_links(mixed, sketches, shingles, groups, 80).collect()
    assert {tuple(sorted(pair)) for pair in found} == {(2 * k, 2 * k + 1) for k in range(30)}


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicate_groups(empty).count() == 0
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "One two three four five six"), (None, None), (2, "word " * 5000)]
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (2, 1, 2, True)]))


def test_phrase_hashes_take_bounded_memory():
    """A task over many texts holds little more than the hashes that it is about to hand on."""
    words = np.array([f"w{k}" for k in range(50_000)])
    texts = [" ".join(some) for some in np.random.default_rng(3).choice(words, (12_000, 400))]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * len(texts)})
    listed = phrases.slot_hashes(SimpleNamespace(mapInArrow=lambda task, schema: task), 3, 10, 2)
    tracemalloc.start()
    try:
        found = sum(len(data) // 4 for out in listed(iter([batch])) for data in out.column("hashes").to_pylist())
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert 2 * 12_000 * 398 < found <= 3 * 12_000 * 400
    assert peak < 150e6


def expected_collocations(texts, least, cover):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", lower(text)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[k : k + size]) for size in (1, 2, 3) for k in range(len(found) - size + 1))
    for lang, n in counts.items():
        frequent = [p for p in n if len(p) > 1 and n[p] >= least]
        held = {p for p in frequent for q in frequent if len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n[q] >= cover * n[p]}
        rows = []
        for p in set(frequent) - held:
            score, cut = min((10**6 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows), 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("slot_bytes", [1 << 25, 2000])
def test_collocations_count_every_frequent_phrase(spark, monkeypatch, slot_bytes):
    monkeypatch.setattr(phrases, "SLOT_BYTES", slot_bytes)
    rnd = random.Random(6)
    words = [f"W{k}" for k in range(60)] + ["é", "the", "in"]
    texts = [(None, "aa"), ("", "zz"), ("one", None)]
    for _ in range(300):
        drawn = [rnd.choice([*words[: rnd.choice([5, 20, 63])], "new york City", "Q R"]) for _ in range(rnd.randint(0, 80))]
        texts.append(("".join(w + rnd.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for w in drawn), rnd.choice(["aa", "bb", None])))
    found = phrases.collocations(spark.createDataFrame([(*t, 0) for t in texts], "text string, lang string, n int").repartition(3)).collect()
    assert sorted(map(tuple, found)) == sorted(expected_collocations(texts, 10, 50))


def test_each_phrase_hash_reaches_one_slot_a_bounded_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1000)
    texts = spark.createDataFrame([(f"often w{k} " + "often " * 50, "aa") for k in range(100)], "text string, lang string").coalesce(1)
    rows = phrases.slot_hashes(texts, 1, 10, 3).collect()
    assert len(rows) == len({r.slot for r in rows}) <= 8
    assert sum(len(phrases.unpack(r.hashes)) for r in rows) == 100 + 10
    numbers = np.array([0, 0, 7, 1 << 31, (1 << 32) - 1], np.uint32)
    assert phrases.unpack(phrases.pack(numbers)).tolist() == numbers.tolist()


def test_phrase_counts_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}

    before = shuffled()
    texts = spark.createDataFrame([("one two three four", "en")] * 20, "text string, lang string").repartition(4)
    counts, _ = phrases.frequent_phrases(texts, 3, 10)
    until = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not left and counts.count() == 9


def test_collocation_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("aa", 2, "x y", 5_000_000_000), ("aa", 1, "x", 5_000_000_001), ("aa", 1, "y", 5_000_000_000)], "lang string, size int, phrase string, n long")
    words = spark.createDataFrame([("aa", 10_000_000_001)], "lang string, n long")
    assert [tuple(r) for r in phrases.scored(counts, words, 50, 5).collect()] == [("aa", 1, "x y", 5_000_000_000, 5_000_000_001, 5_000_000_000, 10_000_000_001, 999_999)]


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("longest_list", [16, 2])
def test_spelling_variants_are_all_words_one_edit_apart(spark, monkeypatch, longest_list):
    monkeypatch.setattr(spelling, "LIST", longest_list)
    rnd = random.Random(7)
    counts = Counter()
    for _ in range(150):
        word = "".join(rnd.choices("abé", k=rnd.randint(4, 12)))
        counts[word] += rnd.choice([1, 2, 30, 400])
        for _ in range(3):
            at = rnd.randrange(len(word))
            counts[word[:at] + rnd.choice(["", "a", "bb"]) + word[at + 1 :]] += rnd.choice([1, 2, 3])
    counts = {w: n for w, n in counts.items()}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, key string"), shortest=5).collect()

    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 5}
    gaps = defaultdict(set)
    for w in known:
        gaps[w].add((w, None))
        for k in range(len(w)):
            gaps[w[:k] + w[k + 1 :]].add((w, k))
    near = defaultdict(set)
    for a, b in itertools.chain(*(itertools.permutations(g, 2) for g in gaps.values())):
        if a[0] != b[0] and (a[1] == b[1] or None in (a[1], b[1])):
            near[a[0]].add(b[0])
    best = {w: min(others, key=lambda o: (-known[o], o)) for w, others in near.items()}
    form = {w: f for w, f in best.items() if known[f] >= 10 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert sorted(map(tuple, found)) == sorted((w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items())


def test_words_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, "Straße, ÉCOLES x1234567 ab-cdefghij"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.lower_words(texts, 6).collect()) == ["cdefghij", "straße", "Écoles"]
    assert spelling.spelling_variants(spelling.lower_words(texts.limit(0), 7)).count() == 0
