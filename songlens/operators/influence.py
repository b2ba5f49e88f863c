"""Ranking artists by how strongly the lists of similar artists lead to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from songlens.runtime import store

FOLLOW = 0.85


def artist_influence(tracks: DataFrame, follow: float = FOLLOW, error: float = 1e-4) -> DataFrame:
    """Influence of every artist: artist_id, n_listed_by (artists that list it), influence.

    Think of a listener who moves on to one of the similar artists with probability ``follow`` and
    otherwise, or where none is listed, to any artist at all.  Influence is the share of time spent with an artist;
    it adds up to 1.  Each artist's list is taken from all its rows together, without itself and without repeats.

    Leaving out where dead ends lead changes all values by one common factor, so each round only passes
    on, along the lists, what the round before has added.  No artist's value is off by more than the largest
    amount passed on in the last round, relative to that value; rounds go on until it is at most
    ``error``.  Scaling the sum to 1 can double that.
    """
    spark = tracks.sparkSession
    every = tracks.select("artist_id", F.explode_outer("similar_artists").alias("listed"))
    lists = store(every.where(F.col("listed") != F.col("artist_id")).distinct())
    names = every.select(F.explode(F.array("artist_id", "listed")).alias("artist_id"))
    artists = store(names.where(F.col("artist_id").isNotNull()).distinct())
    listing = lists.groupBy("artist_id").agg((F.lit(follow) / F.count(F.lit(1))).alias("share"))
    steps = store(lists.join(listing, "artist_id"))
    n, n_listing = artists.count(), listing.count()
    if not n:
        return spark.createDataFrame([], "artist_id string, n_listed_by bigint, influence double")
    # A first guess whose sum is right, so that later rounds only move influence around.
    start = n / (n - follow * n_listing)
    received = steps.groupBy(F.col("listed").alias("artist_id")).agg(F.sum(F.col("share") * start).alias("amount"))
    change = artists.join(received, "artist_id", "left").select(
        "artist_id", (F.coalesce("amount", F.lit(0.0)) + 1 - start).alias("amount")
    )
    changes = [artists.withColumn("amount", F.lit(start))]
    while True:
        largest = Observation()
        changes.append(store(change.observe(largest, F.max(F.abs("amount")).alias("amount"))))
        if (largest.get["amount"] or 0.0) <= error:
            break
        passed_on = F.sum(F.col("share") * F.col("amount")).alias("amount")
        change = steps.join(changes[-1], "artist_id").groupBy(F.col("listed").alias("artist_id")).agg(passed_on)
    totals = store(reduce(DataFrame.unionByName, changes).groupBy("artist_id").agg(F.sum("amount").alias("amount")))
    listed_by = lists.groupBy(F.col("listed").alias("artist_id")).agg(F.count(F.lit(1)).alias("n_listed_by"))
    whole = totals.agg(F.sum("amount").alias("whole"))
    return totals.join(listed_by, "artist_id", "left").crossJoin(F.broadcast(whole)).select(
        "artist_id", F.coalesce("n_listed_by", F.lit(0)).alias("n_listed_by"), (F.col("amount") / F.col("whole")).alias("influence")
    )
