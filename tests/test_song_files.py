"""Scanning folder trees of song files and numbering their lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from songdata import write_tree

from songlens.sources.song_files import number_lines, relative_path, scan_lines, scan_song_files


def test_scan_reads_every_file_at_any_depth_byte_for_byte(spark, scratch):
    files = {
        "top.tsv": ["a\tb", "", "  ", 'q"uote\r', "ünïcödé"],
        "x/y/z/deep.tsv": ["deep1", "deep1"],
        "x/with space+plus.tsv": ["s"],
    }
    write_tree(scratch, files)
    got = sorted((r.file_path, r.line) for r in scan_lines(spark, scratch).collect())
    expected = sorted((path, line) for path, lines in files.items() for line in lines)
    assert got == expected


@pytest.mark.parametrize("name", ["top #1", "what?", "50% off%20", "a+b c"])
def test_any_root_folder_name_gives_relative_paths(spark, scratch, name):
    root = os.path.join(scratch, name)
    write_tree(root, {"x/y.tsv": ["1"], "z #2?.tsv": ["2"]})
    for path in (root, f"file://{root}/", f"file:{root}"):
        assert {tuple(r) for r in scan_lines(spark, path).collect()} == {("x/y.tsv", "1"), ("z #2?.tsv", "2")}


def test_line_numbers_hold_across_many_splits(spark, scratch):
    big = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    files = {"a/big.tsv": big, "b/small.tsv": ["one", "", "three"], "c.tsv": ["solo"]}
    write_tree(scratch, files)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        positioned = scan_song_files(spark, scratch)
        assert positioned.rdd.getNumPartitions() > 5
        got = sorted((r.file_path, r.line_no, r.line) for r in number_lines(positioned).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted((p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines))
    assert got == expected


def test_numbering_does_not_shuffle_the_text(spark, scratch):
    write_tree(scratch, {f"{i}.tsv": [os.urandom(1000).hex() for _ in range(100)] for i in range(3)})
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # far less than the text
    try:
        plan = number_lines(scan_song_files(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_of_root_given_with_trailing_slash(spark, scratch):
    write_tree(scratch, {"d/f.tsv": ["x"]})
    assert scan_lines(spark, scratch + os.sep).first().file_path == "d/f.tsv"


def test_relative_paths_with_spaces_percent_signs_and_non_ascii_names(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-ø é%20-", dir="/tmp")
    write_tree(root, {"dír ü/file ñ+x%41.tsv": ["a"], "plain.tsv": ["b"]})
    got = sorted((r.file_path, r.line) for r in scan_lines(spark, root).collect())
    assert got == [("dír ü/file ñ+x%41.tsv", "a"), ("plain.tsv", "b")]


def test_line_numbers_without_a_checkpoint_folder(spark, scratch, monkeypatch):
    import songlens.runtime as runtime

    monkeypatch.setattr(runtime, "checkpoint_dir", lambda session: None)
    write_tree(scratch, {"a.tsv": ["x", "y", "z"], "b/c.tsv": ["", "w"]})
    got = sorted((r.file_path, r.line_no, r.line) for r in number_lines(scan_song_files(spark, scratch)).collect())
    assert got == [("a.tsv", 1, "x"), ("a.tsv", 2, "y"), ("a.tsv", 3, "z"), ("b/c.tsv", 1, ""), ("b/c.tsv", 2, "w")]


def test_line_numbers_hold_when_later_reads_split_the_files_differently(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 37) for i in range(4000)]
    write_tree(scratch, {"big.tsv": lines, "b/small.tsv": ["one", "", "three"]})
    settings = {"spark.sql.files.minPartitionNum": "9", "spark.sql.files.openCostInBytes": "1"}
    numbered = number_lines(scan_song_files(spark, scratch))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        got = sorted((r.file_path, r.line_no, r.line) for r in numbered.collect())
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert got == [("b/small.tsv", i + 1, line) for i, line in enumerate(["one", "", "three"])] + [
        ("big.tsv", i + 1, line) for i, line in enumerate(lines)
    ]


def test_relative_paths_of_bucket_roots_and_of_folders_named_like_their_bucket(spark):
    cases = [
        ("s3a://bucket/a/b.tsv", "s3a://bucket", "a/b.tsv"),
        ("s3a://songs/songs/a.tsv", "s3a://songs/songs", "a.tsv"),
        ("s3a://songs/songs/songs/a.tsv", "s3a://songs/songs/", "songs/a.tsv"),
        ("file:///data/in/x/a.tsv", "/data/in", "x/a.tsv"),
        ("file:/data/in/a.tsv", "file:///data/in", "a.tsv"),
        ("hdfs://host:8020/data/a.tsv", "hdfs://host:8020/data", "a.tsv"),
    ]
    for uri, root, expected in cases:
        frame = spark.createDataFrame([(uri,)], "uri string")
        assert frame.select(relative_path(F.col("uri"), root)).first()[0] == expected
