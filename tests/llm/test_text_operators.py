"""Passages, lines, quality, near duplicates and toxicity against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
from corpus import SCHEMA, odd_documents, text
from pyspark.sql import functions as F

from songlens.llm import jaccard_join, line_dedup, line_quality, phrase_dedup, toxicity
from songlens.llm.text_arrays import Words, hash_spans

SPACES = " \t\n\x0b\f\r"


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", t or "")


def test_words_and_their_hashes():
    texts = [None, "", "a bb", " a\tbb a ", "bb", "x" * 3_000_000 + " a"]
    found = Words(pa.array(texts))
    data = found.data.tobytes()
    spans = [data[a:b].decode() for a, b in zip(found.start, found.end, strict=True)]
    assert spans == [w for t in texts for w in words(t)]
    assert found.count.tolist() == [len(words(t)) for t in texts]
    by_word = collections.defaultdict(set)
    for word, value in zip(spans, hash_spans(found.data, found.start, found.end), strict=True):
        by_word[word].add(value)
    assert all(len(v) == 1 for v in by_word.values()) and len({min(v) for v in by_word.values()}) == len(by_word)


def test_repeated_passages_are_removed_whatever_the_number_of_shards(spark, docs, no_docs):
    seen, expected = set(), {}
    for doc_id, t, *_ in sorted(odd_documents()):
        own = words(t)
        keep = [True] * len(own)
        for start in range(len(own) - 19):
            window = tuple(own[start : start + 20])
            if window in seen:
                keep[start : start + 20] = [False] * 20
            seen.add(window)
        expected[doc_id] = (" ".join(w for w, k in zip(own, keep, strict=True) if k), len(own), keep.count(False))
    for shard_bytes in (1 << 23, 4000):
        clashing = docs.withColumns({"shard": F.lit("x"), "part": F.lit(1)})
        got = phrase_dedup.drop_repeated_passages(clashing, shard_bytes=shard_bytes).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected
    assert phrase_dedup.drop_repeated_passages(no_docs).count() == 0


def test_shared_lines_are_dropped(spark, no_docs):
    rows = [(i, f"Shared Line \nown {i}\n\n{'é Ä' if i % 2 else 'É Ä'}", "s", "x") for i in range(12)]
    rows += [(12, None, "s", "x"), (13, "\tSHARED LINE", "s", "x"), (14, "shared line\n" * 70 + "last", "s", "x"), (0, rows[0][1], "s", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"hash": F.lit(1), "keep": F.lit("k"), "n_lines": F.lit("old")})
    got = line_dedup.drop_shared_lines(docs, min_docs=7)
    assert got.columns == ["doc_id", "text", "source", "lang", "hash", "keep", "n_lines", "n_dropped"]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()}
    assert got.count() == len(rows)
    assert found[1] == ("own 1\n\né Ä", 4, 1) and found[0] == ("own 0\n\nÉ Ä", 4, 1)  # A-Z alone ignore case
    assert found[12] == ("", 1, 0) and found[13] == ("", 1, 1) and found[14] == ("last", 71, 70)
    first = {r.doc_id: r.n_dropped for r in line_dedup.drop_shared_lines(docs, min_docs=7, keep_first=True).collect()}
    assert first[1] == 1 and first[0] == 0
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


def test_quality_counts_and_verdicts(spark, docs, no_docs):
    good = [(i, text(i, 80).capitalize() + ".\n" + text(i + 5000, 60).capitalize() + ".") for i in range(100, 160)]
    bad = [(i, "\n".join("### " + w.upper() + "!!" for w in text(i, 80).split())) for i in range(200, 260)]
    train = spark.createDataFrame(good[:40] + bad[:40], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(i, int(i < 200)) for i, _ in good[:40] + bad[:40]] + [(1, None), (None, 1)], "doc_id long, quality int"
    )
    model = line_quality.train_line_field(train, labels)
    unseen = spark.createDataFrame(good[40:] + bad[40:], "doc_id long, text string").withColumn("kept", F.lit("old"))
    assert all(r.kept == (r.doc_id < 200) for r in line_quality.judge_quality(unseen, model).collect())
    for row in line_quality.judge_quality(docs, model).collect():
        own, lines = words(row.text), [x for x in (row.text or "").split("\n") if words(x)]
        triples = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        often = {t for t, n in collections.Counter(triples).items() if n > 1}
        inside = {i + j for i, t in enumerate(triples) if t in often for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), len(inside),
        )
        assert row.base_failed == (len(own) < 50 or 2 * len(inside) > len(own)) and not (row.base_failed and row.kept)
    assert line_quality.judge_quality(no_docs, line_quality.train_line_field(no_docs, labels)).count() == 0


def test_boilerplate_around_good_text_is_found_line_by_line(spark):
    """Made-up documents: sentences are content, shouted menu lines are not."""
    sentence = lambda seed: text(seed, 25).capitalize() + "."
    menu = lambda seed: " ".join("## " + w.upper() + "!!" for w in text(seed, 6).split())
    good = [(i, "\n".join([*map(sentence, range(90 * i, 90 * i + 8)), *[menu(i)] * (i % 3)])) for i in range(100, 180)]
    bad = [(i, "\n".join([sentence(i), *map(menu, range(90 * i, 90 * i + 12))])) for i in range(200, 280)]
    train = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad], "doc_id long, quality int")
    mixed = [[menu(1), menu(2), *map(sentence, range(6)), menu(3)], [sentence(9), *map(menu, range(9)), sentence(10)]]
    lines = line_quality.describe(pa.array(["\n".join(m) for m in mixed]))
    for max_lines in (500, 12):  # 12 leaves out a line of each longer document
        model = line_quality.train_line_field(train, labels, max_lines=max_lines)
        assert model.decode(lines.features, lines.first).tolist() == [int("##" not in x) for m in mixed for x in m]
    judged = line_quality.judge_quality(spark.createDataFrame([("\n".join(m),) for m in mixed], "text string"), model)
    assert [(0.5 < r.content < 1, 0 < r.content < 1) for r in judged.collect()] == [(True, True), (False, True)]


def test_decoding_finds_the_best_line_sequence():
    rng = np.random.default_rng(5)
    sizes = [4, 1, 6, 3]
    first, features = np.concatenate([[0], np.cumsum(sizes)]), rng.normal(size=(14, 3))
    model = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    found = model.decode(features, first)
    for start, end in itertools.pairwise(first):
        def score(states, rows=features[start:end]):
            steps = sum(model.steps[a, b] for a, b in itertools.pairwise(states))
            return steps + sum(row @ model.weights for row, s in zip(rows, states, strict=True) if s)

        assert tuple(found[start:end]) == max(itertools.product((0, 1), repeat=end - start), key=score)


def _classes(rows, size=5, threshold=0.8):
    sets = {i: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} for i, t, *_ in rows if (w := words(t))}
    label = {i: i for i, *_ in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if own == high else own for i, own in label.items()}
    return label


def test_near_duplicate_classes(spark, docs, no_docs, monkeypatch):
    rows = odd_documents()
    base = text(77, 200).split()
    for i in range(70):  # a large group of texts that all differ a little
        rows.append((100 + i, " ".join([*base[: 2 * i + 1], f"own{i}", *base[2 * i + 2 :]]), "a", "x"))
    rows += [(200 + i, "shared words at the start of many texts " * 2 + text(300 + i, 60), "a", "x") for i in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit(0))
    expected = _classes(rows)
    assert {r.doc_id: r.class_id for r in jaccard_join.near_duplicate_classes(frame).collect()} == expected
    monkeypatch.setattr(jaccard_join, "MAX_NODE", 40)  # nodes are split between tasks
    assert {r.doc_id: r.class_id for r in jaccard_join.near_duplicate_classes(frame).collect()} == expected
    assert jaccard_join.near_duplicate_classes(no_docs).count() == 0


def test_near_copies_are_found_among_many_half_alike_texts(spark):
    base, rows = text(78, 204).split(), []
    for i in range(400):  # pages on one template, below the threshold to each other, each with one near copy
        page = [*base[:180], *text(1000 + i, 24).split()]
        rows += [(2 * i, " ".join(page), "a", "x"), (2 * i + 1, " ".join([*page[:-1], "end"]), "a", "x")]
    got = jaccard_join.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {i: (i - i % 2, 1) for i in range(800)}


def test_unrelated_texts_do_not_meet(spark):
    rows = [(i, f"only{i} words{i} of{i} text{i} number{i}", "a", "x") for i in range(20_000)]
    rows.append((20_000, rows[0][1] + " " + rows[0][1], "a", "x"))  # shares a fifth of its n-grams at least
    described = jaccard_join.sketches(spark.createDataFrame(rows, SCHEMA), 5, 14)
    nodes = jaccard_join.first_nodes(described.withColumnRenamed("doc_id", "set_id").withColumn("set_id", F.col("set_id").cast("bigint")))
    together = nodes.groupBy("node").agg(F.collect_list("set_id").alias("ids")).where(F.size("ids") > 1).collect()
    assert len(together) < 60 and any(sorted(r.ids) == [0, 20_000] for r in together)


def test_every_link_of_a_large_group_counts(spark, monkeypatch):
    rng, base, rows = np.random.default_rng(4), text(79, 200).split(), []
    for i in range(300):
        own = list(base)
        for place in rng.choice(200, 1 + i % 3, replace=False):
            own[place] = f"own{i}"
        rows.append((i, " ".join(own), "a", "x"))
    sets = [set(zip(*(words(t)[k:] for k in range(5)), strict=False)) for _, t, *_ in rows]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(expected.values())) > 10
    monkeypatch.setattr(jaccard_join, "MAX_NODE", 100)  # nodes are split between tasks
    got = jaccard_join.near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.n_links for r in got} == expected


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (55, 60)], "a long, b long")
    got = {r.id: r.class_id for r in jaccard_join.connected(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 55: 50, 60: 50}


def test_toxicity_on_held_out_texts(spark, docs, no_docs):
    # "grumblebad" and "nastyword" are made up for this test and stand for insults.
    rows = [(i, text(i, 60) + (" You Grumblebad, " if i % 4 == 0 else " nastyword! " if i % 4 == 1 else " ") + text(i + 5000, 60)) for i in range(1, 600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = frame.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"))
    weights = toxicity.train_toxicity(frame, labels)
    assert 0 < (weights != 0).sum() < 5000
    scores = toxicity.score_toxicity(frame.where("doc_id >= 400"), weights).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 < 2) for r in scores]) > 0.97
    odd = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, weights).collect()}
    assert len(odd) == 12 and odd[1] == odd[2] == odd[3] and odd[4] == odd[5] and all(0 <= s <= 1 for s in odd.values())
    assert toxicity.score_toxicity(no_docs, toxicity.train_toxicity(no_docs, labels)).count() == 0


def test_documents_lose_the_lines_that_plain_python_drops(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    lower = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    found = collections.Counter(k for _, k in {(i, key(line)) for i, t in rows for line in t.split("\n")})
    wanted = {}
    for i, t in rows:
        lines = t.split("\n")
        kept = [line for line in lines if not key(line) or found[key(line)] < 10]
        wanted[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = line_dedup.documents_without_shared_lines(spark, folder)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got.collect()} == wanted
    assert sum(n for _, n, _ in wanted.values()) > 20


def test_shared_lines_far_apart_in_a_long_document(spark):
    long = [str(i) for i in range(1000)]
    long[70] = long[700] = "Menu"
    docs = [(0, "\n".join(long)), *((i, "menu\nown " + str(i)) for i in range(1, 10))]
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got[0].split("\n") == [line for line in long if line != "Menu"] and got[3] == "own 3"
