"""Artist terms that go together more often than chance, as a help to extend the genre lexicon."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlens.operators.genres import term_matches
from songlens.runtime import store


def term_associations(songs: DataFrame) -> DataFrame:
    """Every pair of terms that some artist has both of, with how often and how surely they go together.

    ``songs`` has artist_id and terms.  Artists are counted, each with the distinct terms of all its songs;
    songs without an artist_id are ignored.  Columns: term_a and term_b (in code point order), n_a, n_b and n_both
    (artists), lift (n_both against what chance would give) and g2, the log-likelihood ratio
    of the two terms being independent: the higher, the surer.
    """
    named = songs.where(F.col("artist_id") != "").select("artist_id", F.explode("terms").alias("term"))
    owned = store(named.where(F.col("term").isNotNull()).distinct())
    n_artists = owned.agg(F.count_distinct("artist_id").alias("n"))
    sizes = owned.groupBy("term").agg(F.count(F.lit(1)).alias("artists"))
    a, b = (owned.select("artist_id", F.col("term").alias(f"term_{x}")) for x in "ab")
    pairs = a.join(b, "artist_id").where(F.col("term_a") < F.col("term_b")).groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("n_both"))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("term").alias(f"term_{x}"), F.col("artists").alias(f"n_{x}")), f"term_{x}")
    pairs = pairs.crossJoin(F.broadcast(n_artists))
    n_a, n_b, both, n = (F.col(c).cast("double") for c in ("n_a", "n_b", "n_both", "n"))
    groups = [(both, n_a * n_b), (n_a - both, n_a * (n - n_b)), (n_b - both, (n - n_a) * n_b), (n - n_a - n_b + both, (n - n_a) * (n - n_b))]
    parts = [F.when(seen > 0, seen * F.log(seen * n / chance)).otherwise(0.0) for seen, chance in groups]
    return pairs.select(
        "term_a", "term_b", "n_a", "n_b", "n_both", (both * n / (n_a * n_b)).alias("lift"), (2 * reduce(add, parts)).alias("g2")
    )


def term_suggestions(associations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each term without a keyword, the terms with one that it goes with more often than chance, the surest first.

    Columns: term, goes_with, n_both, lift, g2.  They tell which genre a missing keyword may belong to.
    """
    a, b = F.col("term_a"), F.col("term_b")
    often = associations.where("lift > 1").select(
        F.explode(F.array(F.struct(a.alias("term"), b.alias("goes_with")), F.struct(b.alias("term"), a.alias("goes_with")))).alias("pair"),
        "n_both", "lift", "g2",
    ).select("pair.*", "n_both", "lift", "g2")
    terms = store(often.select("term").distinct())
    known = store(term_matches(terms, lexicon).select("term").distinct())
    found = often.join(known, "term", "left_anti").join(known.withColumnRenamed("term", "goes_with"), "goes_with", "left_semi")
    return found.select("term", "goes_with", "n_both", "lift", "g2").orderBy("term", F.desc("g2"), "goes_with")
