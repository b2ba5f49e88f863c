"""Finding tracks that are the same recording under different track ids.

Artist, title and length must agree, titles up to a few typing errors.  Titles with few differences share at
least one of their first character triples, whatever fixed order the triples are put in, so only tracks with such a
triple in common are compared.  Chains of matches form groups.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlens.runtime import store

SECONDS = 2  # how far the lengths of two copies may lie apart
LETTERS_PER_EDIT = 10
_TRIPLE = 3


@F.pandas_udf(T.StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Text without case, accents, spaces and punctuation: only letters and decimal digits stay."""
    plain = lambda text: "".join(c for c in unicodedata.normalize("NFKD", text).lower() if c.isalpha() or c.isdecimal())
    return texts.map(plain, na_action="ignore")


def _shared_triples(title: Column) -> Column:
    """Keys of which two titles within the allowed edits have one in common.

    The longer title of a pair has at most a ninth more letters than an edit costs, which bounds the edits; each edit
    removes three triples at most, and never all.  Titles too short for an edit are their own key.
    """
    starts = F.sequence(F.lit(1), F.char_length(title) - _TRIPLE + 1)
    triples = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.substr(title, i, F.lit(_TRIPLE)))))
    edits = F.floor(F.char_length(title) / (LETTERS_PER_EDIT - 1)).cast("int")
    return F.when(edits > 0, F.slice(F.array_sort(triples), F.lit(1), edits * _TRIPLE + 1)).otherwise(F.array(F.xxhash64(title)))


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest name in each chain of links: node, group.  ``links`` has the names a and b.

    Every round links all neighbours of a node to the smallest among them, first the larger ones, then the
    smaller ones; the number of rounds grows with the logarithm of the longest chain.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        larger = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = larger.where("high != low").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
        links = store(smaller.select("link.*").where("high != low").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("group"))
        seen = state


def same_recordings(songs: DataFrame) -> DataFrame:
    """Tracks that share a recording with another track: track_id, group_id, n_tracks.

    ``songs`` has track_id, artist_name, title and duration; several rows of a track are several chances to match.  Two tracks
    match if their plain artist names are equal, their durations at most 2 seconds apart, and their plain titles at most one
    edit per ten letters of the longer one apart.  ``group_id`` is the smallest track id of a chain of matches.

    Rows without a track id, name, title or finite duration are ignored; repeated rows change nothing.
    """
    duration = F.col("duration").cast("double")
    rows = songs.where((F.col("track_id") != "") & (F.abs(duration) < float("inf")) & ~F.isnan(duration))
    rows = rows.select("track_id", plain_text("artist_name").alias("name"), plain_text("title").alias("title"), duration.alias("duration"))
    # Copies of a title within the same 2 seconds all match, so one row stands for them.
    slot = F.floor(F.col("duration") / SECONDS).alias("slot")
    members = store(rows.where((F.col("name") != "") & (F.col("title") != "")).select("track_id", "name", "title", slot, "duration").distinct())
    titles = store(members.groupBy("name", "title", "slot").agg(
        F.min("track_id").alias("first"), F.min("duration").alias("low"), F.max("duration").alias("high")
    ))
    keyed = titles.withColumn("key", F.explode(_shared_triples(F.col("title"))))
    earlier = keyed.select("name", "key", *[F.col(c).alias(f"e_{c}") for c in ("slot", "title", "first", "high")])
    later = keyed.withColumn("e_slot", F.explode(F.array("slot", F.col("slot") - 1)))
    longest = F.greatest(F.char_length("title"), F.char_length("e_title"))
    close = (F.col("slot") == F.col("e_slot")) & (F.col("title") > F.col("e_title")) | (F.col("slot") > F.col("e_slot")) & (F.col("low") - F.col("e_high") <= SECONDS)
    alike = F.levenshtein("title", "e_title") <= F.floor(longest / LETTERS_PER_EDIT)
    near = (F.abs(F.char_length("title") - F.char_length("e_title")) <= longest / LETTERS_PER_EDIT)
    matches = later.join(earlier, ["name", "key", "e_slot"]).where(close & near).select("first", "e_first", "title", "e_title").distinct().where(alike)
    copies = members.join(titles.select("name", "title", "slot", "first"), ["name", "title", "slot"])
    links = matches.select(F.col("first").alias("a"), F.col("e_first").alias("b")).unionByName(copies.select(F.col("track_id").alias("a"), F.col("first").alias("b")))
    found = connected_groups(links)
    groups = found.unionByName(found.select(F.col("group").alias("node"), "group").distinct())
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n_tracks"))
    return groups.join(sizes, "group").select(F.col("node").alias("track_id"), F.col("group").alias("group_id"), "n_tracks")
