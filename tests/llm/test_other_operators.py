"""Packing, mixing, URLs, neighbours and archives against plain Python and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from corpus import SCHEMA, odd_documents, text
from pyspark.sql import functions as F

from songlens.llm import mixing, nearest, packing, url_filters, warc


def test_packed_sequences_hold_every_document_without_gaps(spark, docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    pieces = packing.pack_documents(docs.withColumn("ids", F.lit("clash")), path, sequence_length=512)
    tokenizer, found = Tokenizer.from_file(path), {}
    rows = pieces.collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = found.setdefault(row.doc_id, [])
        assert row.start == len(own) and row.length == len(row.ids) <= 512
        assert row.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in row.ids))
        own += row.ids
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in odd_documents()}
    assert all(r.length == 512 for r in rows if r.start + r.length < len(found[r.doc_id]))
    places = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == places.get(row.sequence_id, 0)
        places[row.sequence_id] = row.offset + row.length
    assert max(places.values()) <= 512
    assert {r.sequence_id: len(r.ids) for r in packing.sequences(pieces).collect()} == places
    assert packing.pack_documents(no_docs, path).count() == 0


def test_words_tokenised_apart_equal_whole_texts():
    tokenizer = packing.WordTokenizer(open(packing.tokenizer_path(), encoding="utf-8").read())
    texts = ["It's 'tis don 't 12,3!! x_y", "á. é̂! İ. ΣΑΣ ǅ ½ a\x1cb c\u00a0d e\u0085f", "end<|endoftext|> of", "", "한글 a！ b‍!", text(9, 200).upper()]
    assert tokenizer.encode(texts) == tokenizer._encode(texts)


def test_the_best_bin_is_chosen_and_the_fullest_closes_first():
    bins = packing.OpenBins(capacity=10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 7, 6, 3, 2)] == [(2, 0), (3, 0), (4, 0), (3, 7), (4, 6)]
    rng, bins, filled = random.Random(3), packing.OpenBins(100, 50), {}
    for _ in range(5000):
        n = rng.randint(1, 100)
        number, offset = bins.place(n)
        assert offset == filled.get(number, 0)
        filled[number] = offset + n
    assert max(filled.values()) == 100 and sum(filled.values()) > 95 * len(filled)


def test_mix_meets_its_targets_and_repeats_exactly(spark, docs, no_docs):
    rng = random.Random(1)
    rows = [(i, text(i, rng.randint(1, 40)), rng.choice(["a", "a", "a", "b", "c", "d", "é", None]), "x") for i in range(1500)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("clash"))
    quality = spark.createDataFrame([(i, 8.0 if i % 2 else 0.25) for i in range(1500)], "doc_id long, weight double")
    mix = mixing.mix_sources(frame, quality=quality, slices=16).collect()
    sizes = {i: len(t.split()) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in mix} == sizes
    sources = sorted({r[2] for r in rows if r[2]}) + [None]
    own = {s: sum(sizes[r[0]] for r in rows if r[2] == s) for s in sources}
    weight, target, rest = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}, {}, 1.5 * sum(own.values())
    while True:  # share by weight, fix those above twice their size, share what is left again
        free = [s for s in sources if s not in target]
        level = (rest - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > 2 * own[s]]
        if not over:
            break
        target |= {s: 2 * own[s] for s in over}
    target |= {s: level * weight[s] for s in free}
    for s in sources:
        taken = sum(r.taken for r in mix if r.source == s)
        assert abs(taken - target[s]) <= 20.5 and all(abs(r.target - target[s]) < 1e-6 for r in mix if r.source == s)
    assert max(r.copies for r in mix) <= 2
    extra = [r.doc_id % 2 for r in mix if 0 < r.target % r.source_size and r.copies > r.target // r.source_size]
    assert np.mean(extra) > 0.6  # better documents come first
    again = mixing.mix_sources(frame.repartition(7), quality=quality, slices=16).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in mix}
    assert {r.doc_id: r["size"] for r in mixing.mix_sources(docs).collect()}[3] == 0
    assert mixing.mix_sources(no_docs).count() == 0


def test_urls(spark):
    urls = {
        1: ("HTTPS://WWW.Example.COM/en/x?y#z", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        2: ("http://blog.example.com/en/", "blog.example.com", "/en/", "example.com/en/", "block"),
        3: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        4: ("a://b.net?q=://x", "b.net", "", None, "allow"),
        5: ("//b.net/es/", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("x://b.net/fr/1", "b.net", "/fr/1", "net/fr/", "block"),
        8: ("x://net/es/", "net", "/es/", "net/es/", "block"),
        9: ("x://É.com/", "É.com", "/", "com/", "allow"),
        10: ("x://h.com:80/a\nb?c", "h.com:80", "/a\nb", None, "allow"),
    }
    rows = [(i, u[0], None) for i, u in urls.items()]
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int").withColumn("n", F.lit(1)))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: u[1:] for i, u in urls.items()}
    assert url_filters.judge_urls(spark.createDataFrame([], "page_id long, url string, good int")).count() == 0


def test_templates_with_mostly_bad_pages_are_rejected(spark):
    rows = [(i, f"http://site.org/{'ads' if i % 3 == 0 else 'news'}/{i}/view", int(i % 3 != 0) if i % 2 else None) for i in range(600)]
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert {r.template for r in got} == {"/ads/*/*", "/news/*/*"}
    assert all(r.verdict == ("block" if r.page_id % 3 == 0 else "allow") for r in got)


def test_a_small_bad_section_of_a_large_host_is_rejected(spark):
    rows = [(i, f"http://site.org/{'ads' if i < 60 else 'news'}/{i}", int(i >= 60)) for i in range(9000)]
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert len(got) == 9000 and all(r.verdict == ("block" if r.page_id < 60 else "allow") for r in got)


def test_sections_are_told_apart_at_any_depth(spark):
    rows = [(i, f"http://site.org/a/b/c/d/e/f/{'ads' if i % 3 == 0 else 'news'}/{i}", int(i % 3 != 0)) for i in range(600)]
    rows.append((600, "http://site.org/a/b", None))
    got = url_filters.judge_urls(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert {r.template for r in got} == {"/*/*", "/*/*/*/*/*/*/ads/*", "/*/*/*/*/*/*/news/*"}
    assert len(got) == 601 and all(r.verdict == ("block" if r.page_id % 3 == 0 else "allow") for r in got if r.page_id < 600)


@pytest.mark.parametrize("cell_rows", [20_000, 50])
def test_neighbours_reach_the_target_recall(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nearest, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(30, 16))[rng.integers(0, 30, 2000)] + 0.7 * rng.normal(size=(2000, 16))).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5020, [0.0] * 16, 0), (5040, [float("nan")] * 16, 0), (5060, [None] * 16, 0), (5080, [1.0], 0)]
    odd.append((-20, [9.0], 0))  # a vector of another length ahead of all others changes nothing
    frame = spark.createDataFrame([odd.pop(), *rows, *odd], "vec_id long, vector array<float>, cell int")
    got = nearest.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for row in got:
        assert abs(row.score - exact[row.query_id, row.vec_id]) < 1e-9 and row.vec_id != row.query_id
        better = exact[row.query_id] > exact[row.query_id, row.vec_id]
        better[row.query_id] = False
        hits += better.sum() < 10
    assert len(got) == 1000 and hits >= 900
    lone = frame.where("vec_id >= 5000")  # one usable vector, which is no neighbour of its own
    assert nearest.nearest_neighbours(lone, lone).count() == 0
    few = nearest.nearest_neighbours(frame.where("vec_id BETWEEN 0 AND 3"), frame.where("vec_id = 0"), k=10).collect()
    assert sorted(r["rank"] for r in few) == [1, 2, 3]


def test_archives_round_trip_in_small_ranges(spark, scratch):
    large, noise = "x" * 300, "".join(map(chr, np.random.default_rng(1).integers(32, 0x2FFF, 40_000)))
    html = {1: None, 2: "", 3: large, 4: large, 5: "short", 6: "short", 7: noise, 8: large, 9: "ü" * 50, 10: "ü" * 50, 11: "y" * (17 << 20)}
    rows = [(i, None if i == 3 else f"http://a/é {i}\n", h, "extra") for i, h in html.items()]
    folder = os.path.join(scratch, "archive")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2), folder)
    first = {3: None, 4: 3, 8: 3, 10: 9}
    for range_bytes in (1 << 25, 777):
        found = warc.read_archives(spark, folder, range_bytes).withColumn("id", warc.record_key("record_id")).collect()
        assert sorted(r.id for r in found) == sorted(html)
        for row in found:
            payload = (html[row.id] or "").encode()
            assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            refers = first.get(row.id)
            assert row.record_type == ("revisit" if refers else "response")
            assert row.refers_to == (f"urn:record:{refers}" if refers else None)
            assert row.payload == (None if refers else payload)
    empty = os.path.join(scratch, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.read_archives(spark, empty).count() == 0
