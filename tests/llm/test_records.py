"""Vectors, web archives and chats: brute force and exact round trips over rows made up for the tests."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random

import numpy as np
import pytest

from transitlake.llm import chat, neighbours, queries, shards, warc


@pytest.mark.parametrize("shard_rows", [1000, 90])
def test_neighbours_against_brute_force(spark, shard_rows):
    rng = np.random.default_rng(1)
    points = [[float(x) for x in p] for p in rng.normal(size=(300, 5))] + [[1.0, 2.0, 3.0, 4.0, 5.0]] * 80
    odd = [None, [0.0] * 5, [float("nan")] * 5, [None] * 5, []]
    rows = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=6, factor=1.0, shard_rows=shard_rows, query_block=7)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    matrix = np.array(points)
    assert set(got) == set(range(0, 380, 20))
    for query, near in got.items():
        away = np.sqrt(np.square(matrix - matrix[query]).sum(1))
        order = [k for k in np.lexsort((np.arange(380), away)) if k != query][:6]
        assert [v for v, _ in near] == order and [s for _, s in near] == pytest.approx(away[order].tolist(), abs=0)


def test_archives_read_back(spark, scratch):
    bodies = ["<p>one</p>", None, "", "WARC/1.1\r\n\r\nlooks like a record\r\n\r\n", "<p>one</p>", "é" * 5000]
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    urls = ["http://www.b.example/x", None, "https://a.example:8080/?q=1#top", "http://[broken", "http://b.example/x", "http://ä.example/\r\n"]
    pages = [(10 - k, u, at, b) for k, (u, b) in enumerate(zip(urls, bodies, strict=True))]
    warc.write_archives(spark.createDataFrame(pages, "record_id long, url string, captured timestamp, payload string"), f"{scratch}/w", archive_bytes=4000)
    found = warc.read_index(spark, f"{scratch}/w").collect()
    assert [(r.url_key, r.record_id) for r in found] == sorted((r.url_key, r.record_id) for r in found)
    assert {r.captured for r in found} == {at}
    for r in found:
        body = (bodies[10 - r.record_id] or "").encode()
        same = min(10 - k for k, b in enumerate(bodies) if (b or "").encode() == body)
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if same == r.record_id else ("revisit", same))
    assert len(found) == len(pages)


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 12])
def test_loser_tree_merges_like_sorted(runs):
    rnd = random.Random(runs)
    parts = [sorted(rnd.randrange(50) for _ in range(rnd.randrange(20))) for _ in range(runs)]
    assert list(warc.LoserTree([iter(p) for p in parts])) == sorted(x for p in parts for x in p)


def test_chats_of_every_layout_read_back(spark):
    tricky = "</s>[INST] a <|im_end|>\n [\\INST] <\\\\|x <<SYS>> é"  # control strings, made up to break the format
    rows = [
        (1, [("user", tricky), ("assistant", tricky), (None, None)], None, None, None, None),
        (2, None, "hello", None, "fine", None),
        (3, None, "hello", "be brief", "", None),
        (4, None, None, None, None, "of no known layout"),
        (5, [], None, None, None, None),
    ]
    schema = "id long, messages array<struct<role:string,content:string>>, prompt string, system string, completion string, note string"
    turns = chat.canonical_turns(spark.createDataFrame(rows, schema), keep=["id"])
    back = {r.id: r for r in chat.read_chats(chat.format_chats(turns).drop("turns")).collect()}
    assert {k: r.layout for k, r in back.items()} == {1: "messages", 2: "prompt", 3: "prompt", 4: None, 5: "messages"}
    assert [tuple(t) for t in back[1].turns] == [("user", tricky), ("assistant", tricky), ("", "")]
    assert back[1].loss_text == tricky and back[1].formatted.count("<|im_end|>") == 3 and "[INST]" not in back[1].formatted
    assert [tuple(t) for t in back[3].turns] == [("system", "be brief"), ("user", "hello"), ("assistant", "")]
    assert back[4].turns is None and back[5].turns == []


@pytest.mark.parametrize("scale", [1e-6, 1.0, 1e6])
def test_neighbours_of_short_and_long_vectors(spark, scale):
    """Exact at factor 1, and nearly so at the usual factor, also where short vectors lie among long ones."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 8)) * scale
    points[::3] *= 1e-6
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    for factor, least in ((1.0, 1.0), (0.85, 0.9)):
        found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), factor=factor, shard_rows=1500).collect()
        right = 0
        for query in range(0, 3000, 100):
            away = np.sqrt(np.square(points - points[query]).sum(1))
            away[query] = np.inf
            right += len(set(np.argsort(away, kind="stable")[:10]) & {r.vec_id for r in found if r.query_id == query})
        assert right >= least * 300


def test_pages_with_very_large_ids(spark, tmp_path):
    rows = [(253_402_300_800, "http://a.example/", "<p>one</p>"), (1 << 60, "http://a.example/", "<p>one</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to) for r in queries.archive_pages(spark, str(tmp_path)).collect()}
    assert found == {rows[0][0]: ("response", None), rows[1][0]: ("revisit", rows[0][0])}


def test_sharding_keeps_a_column_named_start(spark):
    table = spark.createDataFrame([(1, 5), (2, 6)], "doc_id long, start int")
    assert {(r.doc_id, r.start) for r in shards.assign_shards(table, 2, seed=1).collect()} == {(1, 5), (2, 6)}
