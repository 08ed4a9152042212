"""Text operators against brute force over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, language, mixing, shards, simhash, substrings, toxicity

ODD_TEXTS = [None, "", " \n\t", "x", "word " * 3000, "!!! 123 ???", "same text here", "same text here"]


def documents(spark, texts, first=0):
    rows = [(first + k, t, "en", f"s{k % 3}") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def sentences(rnd, words, count, length):
    return [" ".join(rnd.choice(words) for _ in range(length)) for _ in range(count)]


def test_language_on_unseen_texts(spark):
    rnd = random.Random(1)
    words = {"aa": ["katta", "tulli", "ommu", "sakki"], "bb": ["shrew", "wright", "thorn", "growth"]}
    rows = [(t, lang) for lang, w in words.items() for t in sentences(rnd, w, 60, 12)]
    network = language.train_language_network(spark.createDataFrame(rows, "text string, lang string"), per_language=50)
    unseen = [(t, lang, 1) for lang, w in words.items() for t in sentences(rnd, w, 20, 9)] + [(t, None, 1) for t in ODD_TEXTS]
    found = language.identify_languages(spark.createDataFrame(unseen, "text string, lang string, score int"), network).collect()
    assert all(r.lang_pred == r.lang for r in found if r.lang)
    assert [r.lang_pred for r in found if r.text in (None, "", " \n\t", "!!! 123 ???")] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found)


def test_language_sample_has_each_text_once(spark):
    rows = [(f"text {'abcdefghij'[k % 10]}", "aa") for k in range(1000)]
    windows, _, _ = language.training_windows(spark.createDataFrame(rows, "text string, lang string"), per_language=10, windows_per_text=3, seed=7)
    assert len(windows) == len({w.tobytes() for w in windows}) == 10


def test_language_sample_does_not_depend_on_partitions(spark):
    rnd = random.Random(2)
    rows = [(" ".join(rnd.choice(["lorem", "ipsum", "dolor", "sit"]) for _ in range(rnd.randrange(1, 300))), rnd.choice(["xx", "yy"])) for _ in range(60)]
    table = spark.createDataFrame(rows, "text string, lang string")
    first, second = (language.training_windows(table.repartition(n), 20, 3, 7) for n in (1, 5))
    assert np.array_equal(first[0], second[0]) and np.array_equal(first[1], second[1])
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.training_windows(table, 20, 3, 7, most_languages=1)


def test_language_without_labels(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    network = language.train_language_network(empty)
    assert language.identify_languages(empty, network).count() == 0
    assert {r.lang_pred for r in language.identify_languages(documents(spark, ODD_TEXTS), network).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark):
    rnd = random.Random(2)
    clean = sentences(rnd, ["river", "stone", "cloud", "letter", "garden"], 200, 30)
    toxic = [t.replace("stone", "grobnik", 1) + " grobnikal" for t in clean[:100]]  # a made-up insult
    docs = documents(spark, clean[100:] + toxic)
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("toxic"))
    network = toxicity.train_toxicity_network(docs, labels.where("doc_id % 4 != 2"))
    scored = toxicity.score_toxicity(docs.where("doc_id % 4 = 2"), network).collect()
    assert all((r.score >= toxicity.CUT) == (r.doc_id >= 100) for r in scored)
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS), network).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score < toxicity.CUT for r in odd)
    assert toxicity.train_toxicity_network(docs, labels.where("toxic = 0")) is None


def test_toxicity_cuts_come_from_all_labels(spark):
    rnd = random.Random(7)
    clean = sentences(rnd, ["river", "stone", "cloud", "letter", "garden"], 400, 30)
    texts = [(t + " grobnikal" * (k % 2)) * (1 + 4 * (k % 4 > 1)) for k, t in enumerate(clean)]  # a made-up insult
    rows = [(k, t, ["aa", "bb"][k % 4 > 1], k % 2) for k, t in enumerate(texts)]  # all texts of bb are longer than the fit reads
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    network = toxicity.train_toxicity_network(docs.drop("toxic"), docs.select("doc_id", "toxic"), per_class=80, longest=300)
    assert set(network.cuts) == {"aa", "bb"}
    judged = toxicity.score_toxicity(docs, network).select("toxic", toxicity.is_toxic(network).cast("int").alias("found")).collect()
    assert all(r.found == r.toxic for r in judged)


def test_near_duplicates_against_all_pairs(spark):
    rnd = random.Random(3)
    base = sentences(rnd, [f"w{k}" for k in range(500)], 30, 80)
    near = [t.replace(t.split()[k % 80], "changed", 1) for k, t in enumerate(base * 4)]
    texts = ODD_TEXTS + base + near
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts), 3, 3).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    before = None
    while group != before:
        before = list(group)
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert [found[k].component_id for k in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 20


def test_fingerprint_is_the_majority_of_shingle_bits():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c \xc3\x89")]
    assert simhash.fingerprint(" A b\tc É", 3) == hashes[0] & hashes[1]


@pytest.mark.parametrize("subtree", [50_000, 2])
def test_repeats_against_every_window(spark, monkeypatch, subtree):
    monkeypatch.setattr(substrings, "SUBTREE", subtree)
    rnd = random.Random(4)
    shared = sentences(rnd, list("abcdefghij"), 4, 35)
    texts = [" ".join([*sentences(rnd, list("abcdefghij"), 1, rnd.randrange(30)), rnd.choice(shared), *sentences(rnd, list("klm"), 1, 9)]) for _ in range(40)]
    texts += ODD_TEXTS + texts[:5]
    seen, expected = {}, {}
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        cut = [False] * len(words)
        for p in range(len(words) - 19):
            if seen.setdefault(tuple(words[p : p + 20]), doc_id) < doc_id:
                cut[p : p + 20] = [True] * 20
        expected[doc_id] = (len(words), sum(cut), " ".join(w for w, c in zip(words, cut, strict=True) if not c))
    found = substrings.remove_repeats(documents(spark, texts), window=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_leaks_in_any_order_of_passages(spark):
    words = [f"w{k}" for k in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, "too short"), (3, None)], "item_id long, text string")
    swapped = " ".join(words[20:] + ["between"] + words[:20]).upper()
    texts = [swapped, ", ".join(words), " ".join(words[:20]), " ".join(sorted(words, key=lambda w: hashlib.md5(w.encode()).digest())), *ODD_TEXTS, "too short"]
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.covered_words) for r in found) == [(0, 1, 40), (1, 1, 40), (len(texts) - 1, 2, 2)]


def tiled_words(document, item, shortest):
    """Marks the longest common run of free words again and again, comparing every pair of places."""
    free_document, free_item, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (shortest - 1, 0, 0)
        for d in range(len(document)):
            for i in range(len(item)):
                n = 0
                while d + n < len(document) and i + n < len(item) and document[d + n] == item[i + n] and free_document[d + n] and free_item[i + n]:
                    n += 1
                best = max(best, (n, -d, -i))
        length, d, i = best[0], -best[1], -best[2]
        if length < shortest:
            return covered
        free_document[d : d + length] = free_item[i : i + length] = [False] * length
        covered += length


def test_leaks_against_tiling_of_all_pairs(spark):
    rnd = random.Random(6)
    phrases = [[rnd.choice("abcdefgh") for _ in range(rnd.randrange(4, 9))] for _ in range(6)]
    pick = lambda most: [word for _ in range(rnd.randrange(1, most)) for word in rnd.choice(phrases)]
    items, texts = [pick(5) for _ in range(12)] + [["a", "b"], ["a"], []], [pick(7) for _ in range(40)] + [["a", "b"], ["b", "a", "b"], []]
    expected = set()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered = tiled_words(text, item, 5) if len(item) >= 5 else len(item) * (text == item)
            if covered and covered >= 0.8 * len(item):
                expected.add((doc_id, item_id, covered))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [" ".join(text) for text in texts]), benchmark).collect()
    assert len(expected) > 40 and {(r.doc_id, r.item_id, r.covered_words) for r in found} == expected


def test_stock_phrase_brings_no_texts_together(spark):
    text = lambda kind, k: " ".join([f"{kind}{k}x{n}" for n in range(9)] + ["which", "of", "these", "is", "true", "choose", "one"])
    tables = [spark.createDataFrame([(k, text(kind, k)) for k in range(30)], f"{key} long, text string") for kind, key in (("d", "doc_id"), ("i", "item_id"))]
    hits, items = (decontaminate.seed_rows(table, table.columns[0], 5) for table in tables)
    items = items.withColumnsRenamed({"position": "item_position", "words": "item_words"})
    assert hits.join(items, "seed").count() == 30 * 30 * 3
    assert decontaminate.candidate_pairs(hits.drop("words"), items, 5, 0.8).isEmpty()


def test_tiles_never_overlap():
    at = np.array([0, 1, 2, 3, 10, 11, 12])  # the second match reuses item words of the first
    tiles = decontaminate.tile(at, np.array([0, 1, 2, 3, 2, 3, 4]), 5)
    assert tiles == [(0, 0, 8)]


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = documents(spark, ODD_TEXTS * 20).withColumn("doc_id", F.col("doc_id") % 100)
    rows = rows.unionByName(rows.limit(50)).withColumn("shard", F.lit("clash"))
    found = shards.assign_shards(rows, 7, seed=5)
    placed = [(r.shard, r.slot) for r in found.collect()]
    sizes = Counter(s for s, _ in placed)
    assert len(placed) == 210 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(placed) == [(s, k) for s in range(7) for k in range(sizes[s])]
    again = shards.assign_shards(rows.repartition(5), 7, seed=5)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, again.collect()))
    assert shards.assign_shards(rows.limit(0), 7).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 1000])
def test_permutation_reaches_every_number_once(spark, rows):
    found = spark.range(rows).select(shards.permute(F.col("id"), rows, 9).alias("n")).collect()
    assert sorted(r.n for r in found) == list(range(rows))


def test_mix_reaches_targets(spark):
    rnd = random.Random(6)
    rows = [(k, None if k % 4 == 3 else f"s{k % 4}", rnd.randrange(2000) if k % 4 else rnd.randrange(100)) for k in range(800)] + [(900, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights, left, open_sources = {"s0": 5, "s1": 2, "s2": 1, None: 5}, sum(sizes.values()), set(sizes)
    expected = {}
    while full := [s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * sizes[s]]:
        for s in full:
            expected[s] = 3 * sizes[s]
            open_sources.remove(s)
        left = sum(sizes.values()) - sum(expected.values())
    expected |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    assert target == pytest.approx(expected)
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in sizes)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_gives_small_sources_their_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 64)  # blocks of about 1,600 words
    sizes = {"a": 100_000, "b": 200, "c": 1000, "d": 2500}
    docs = spark.createDataFrame([(k, s, n // 10) for s, n in sizes.items() for k in range(10)], "doc_id long, source string, size long")
    found = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert dict(taken) == {r.source: round(r.target) for r in found}
    assert taken["b"] == 600 and taken["c"] == 3000


def test_mix_deals_every_source_evenly_to_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 300)
    sizes = {"a": 20_000, "b": 9000, "c": 1000}  # blocks of 100 words
    docs = spark.createDataFrame([(k, s, n // 10) for s, n in sizes.items() for k in range(10)], "doc_id long, source string, size long")
    found = mixing.mix_sources(docs, shards=4).collect()
    assert all(len(r.shard_words) == 4 and min(r.shard_words) >= 0 and sum(r.shard_words) == r.taken for r in found)
    for source in sizes:
        by_shard = [sum(r.shard_words[k] for r in found if r.source == source) for k in range(4)]
        assert sum(by_shard) == round(next(r.target for r in found if r.source == source))
        assert max(by_shard) - min(by_shard) <= 0.2 * sum(by_shard)
