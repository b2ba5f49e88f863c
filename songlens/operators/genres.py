"""Genre classification from weighted artist terms.

A song carries artist terms and their frequencies, aligned by position.  A
term matches a lexicon keyword that occurs in it as a case-sensitive
substring, and each match adds the term's frequency to the keyword's genre,
once per matching keyword.  Scores add up as 32-bit floats in term order.

Walking the genres in their fixed order from a best score of 0, a strictly
greater score makes that genre primary and the old primary secondary.  So the
primary is the highest score above 0 (not NaN), earliest genre on ties, else
OTHER; the secondary is the same choice among the genres before the primary.

Plan: the terms are exploded (a narrow step), their short pieces are joined with
the first characters of the keywords, and the matches are gathered per song by one
aggregation.  Spark broadcasts a lexicon that is small by its size estimate and
shuffles a larger one.  All rows of a song leave the explode in one partition,
so with a broadcast lexicon the map-side partial aggregation collapses each
song and only one compact row per song is shuffled.  Scores and the walk are array
expressions on that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.lexicon import GENRES, OTHER_ORD, genre_name

N_SCORED = len(GENRES) - 1  # OTHER never scores
PREFIX = 3  # characters by which terms and keywords are joined


def explode_terms(songs: DataFrame, keys: Sequence[str], terms: str = "terms", freqs: str = "freqs") -> DataFrame:
    """One row per song and term position: keys, pos, term, freq.

    A null term list counts as empty; freq is the frequency at the same
    position, null when the frequency list is null or shorter.  A song with
    no terms gives one row with pos, term and freq null.
    """
    exploded = songs.select(
        *keys,
        F.col(freqs).alias("_freqs"),
        F.posexplode_outer(F.coalesce(F.col(terms), F.array().cast("array<string>"))).alias("pos", "term"),
    )
    return exploded.select(
        *keys,
        "pos",
        "term",
        F.try_element_at(F.col("_freqs"), F.col("pos") + 1).alias("freq"),
    )


def with_keywords(term_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each term row once per lexicon keyword that the term contains, and once with nulls for the keyword.

    ``lexicon`` has genre_ord, genre and keyword (not empty); its other columns are
    kept.  A term is looked up by its pieces of 1 to PREFIX characters at every
    place.  A keyword of PREFIX or more characters answers to its first ones, a
    shorter one to all of its characters, and it counts where it first occurs in the term.
    """
    slot, term = F.col("_slot"), F.col("term")
    start, size = F.floor(slot / PREFIX).cast("int") + 1, slot % PREFIX + 1
    last = F.coalesce(F.char_length(term), F.lit(0)) * PREFIX - 1
    pieces = term_rows.withColumn("_slot", F.explode(F.sequence(F.lit(-1), last))).withColumn("_start", start)
    pieces = pieces.where((slot < 0) | (F.col("_start") + size - 1 <= F.char_length(term)))
    pieces = pieces.withColumn("_piece", F.when(slot >= 0, F.substring(term, F.col("_start"), size)))
    keyed = lexicon.withColumn("_prefix", F.substring("keyword", 1, PREFIX))
    first_place = F.instr(term, F.col("keyword")) == F.col("_start")
    found = pieces.join(keyed, (F.col("_piece") == F.col("_prefix")) & first_place, "left")
    return found.where((slot < 0) | F.col("keyword").isNotNull()).drop("_slot", "_start", "_piece", "_prefix")


def term_matches(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The keywords that each of the distinct ``terms`` contains: term and the lexicon's columns."""
    return with_keywords(terms.select("term"), lexicon).where(F.col("keyword").isNotNull())


def match_keywords(term_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Pair each term row with every keyword it contains; one without any keeps a row with nulls.

    Each distinct term is matched once, and the rows are joined with the matches.
    """
    distinct = term_rows.select("term").where(F.col("term").isNotNull()).distinct()
    return term_rows.join(term_matches(distinct, lexicon), "term", "left")


def usable_terms(songs: DataFrame, terms: str = "terms", freqs: str = "freqs") -> DataFrame:
    """Songs that can be classified: at least as many frequencies as terms (null lists count as empty)."""
    n_terms = F.size(F.coalesce(F.col(terms), F.array()))
    n_freqs = F.size(F.coalesce(F.col(freqs), F.array()))
    return songs.where(n_freqs >= n_terms)


def _scores(hits: Column) -> Column:
    """Float32 score per scored genre, adding each hit's frequency in term order."""
    zero = F.array_repeat(F.lit(0.0).cast("float"), N_SCORED)
    ordered = F.array_sort(hits)
    return F.aggregate(
        ordered,
        zero,
        lambda acc, h: F.transform(
            acc, lambda s, i: F.when(i == h["genre_ord"], s + h["freq"]).otherwise(s)
        ),
    )


def _walk(scores: Column) -> Column:
    """The genre walk over a score array: struct(best, primary, secondary) as genre ordinals.

    The walk iterates over the scores paired with their positions, so the
    score array is computed once per song.
    """
    start = F.struct(
        F.lit(0.0).cast("float").alias("best"),
        F.lit(OTHER_ORD).alias("primary"),
        F.lit(OTHER_ORD).alias("secondary"),
    )
    indexed = F.transform(scores, lambda score, g: F.struct(score.alias("score"), g.alias("ord")))

    def step(state: Column, x: Column) -> Column:
        return F.when(
            (x["score"] > state["best"]) & ~F.isnan(x["score"]),
            F.struct(x["score"].alias("best"), x["ord"].alias("primary"), state["primary"].alias("secondary")),
        ).otherwise(state)

    return F.aggregate(indexed, start, step)


def song_hits(
    songs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    terms: str = "terms",
    freqs: str = "freqs",
    tags: Sequence[str] = (),
) -> DataFrame:
    """Per classifiable song: keys, carried columns and its keyword hits (pos, genre_ord, freq, tags).

    ``tags`` are further columns of the lexicon that go into each hit.
    """
    keyed = usable_terms(songs, terms, freqs).select(
        F.monotonically_increasing_id().alias("song_key"), *keys, *carry, terms, freqs
    )
    matched = with_keywords(explode_terms(keyed, ["song_key", *keys, *carry], terms, freqs), lexicon)
    hit = F.when(F.col("genre_ord").isNotNull(), F.struct("pos", "genre_ord", "freq", *tags))
    return matched.groupBy("song_key").agg(
        *[F.first(c).alias(c) for c in (*keys, *carry)],
        F.collect_list(hit).alias("hits"),
    )


def classify(
    songs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
    terms: str = "terms",
    freqs: str = "freqs",
) -> DataFrame:
    """Primary and secondary genre of each classifiable song.

    Returns keys, carried columns, primary_genre and secondary_genre.  Songs
    without terms or matches get OTHER for both.
    """
    hits = song_hits(songs, lexicon, keys, carry, terms, freqs)
    walk = _walk(_scores(F.col("hits")))
    return hits.select(
        *keys,
        *carry,
        genre_name(walk["primary"]).alias("primary_genre"),
        genre_name(walk["secondary"]).alias("secondary_genre"),
    )


def genre_scores(
    songs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    terms: str = "terms",
    freqs: str = "freqs",
) -> DataFrame:
    """Per classifiable song and genre with at least one matching keyword: keys, genre_ord, genre, score (float32)."""
    hits = song_hits(songs, lexicon, keys, (), terms, freqs)
    scored = hits.select(
        *keys,
        _scores(F.col("hits")).alias("scores"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["genre_ord"]))).alias("genres"),
    )
    return scored.select(*keys, "scores", F.explode("genres").alias("genre_ord")).select(
        *keys,
        "genre_ord",
        genre_name(F.col("genre_ord")).alias("genre"),
        F.element_at("scores", F.col("genre_ord") + 1).alias("score"),
    )


def songs_in_genre(classified: DataFrame, genre: str) -> DataFrame:
    """Classified songs whose primary genre is exactly ``genre``."""
    return classified.where(F.col("primary_genre") == F.lit(genre))


def keyword_hits(songs: DataFrame, lexicon: DataFrame, terms: str = "terms", freqs: str = "freqs") -> DataFrame:
    """Use of each lexicon keyword: genre, keyword, n_terms, n_songs, weight.

    n_terms counts matching term occurrences, n_songs the songs with at least
    one, and weight sums their frequencies as a double (NaN if any is NaN).
    """
    songs = usable_terms(songs, terms, freqs).withColumn("song_terms", F.col(terms))
    exploded = explode_terms(songs, ["song_terms"], terms, freqs)
    matched = with_keywords(exploded, lexicon).where(F.col("keyword").isNotNull())
    in_earlier_term = F.exists(F.slice("song_terms", F.lit(1), F.col("pos")), lambda t: t.contains(F.col("keyword")))
    return (
        matched.groupBy("genre", "keyword")
        .agg(
            F.count(F.lit(1)).alias("n_terms"),
            F.count_if(~in_earlier_term).alias("n_songs"),
            F.sum(F.col("freq").cast("double")).alias("weight"),
        )
    )


def unmatched_terms(songs: DataFrame, lexicon: DataFrame, terms: str = "terms") -> DataFrame:
    """Terms that contain no lexicon keyword: term, n_songs, n_occurrences."""
    listed = songs.select(F.coalesce(F.col(terms), F.array().cast("array<string>")).alias("song_terms"))
    exploded = listed.select("song_terms", F.posexplode("song_terms").alias("pos", "term")).where(F.col("term").isNotNull())
    first_in_song = F.array_position("song_terms", F.col("term")) == F.col("pos") + 1
    counted = exploded.groupBy("term").agg(
        F.count_if(first_in_song).alias("n_songs"), F.count(F.lit(1)).alias("n_occurrences")
    )
    return counted.join(term_matches(counted, lexicon), "term", "left_anti")


def compare_lexicons(
    songs: DataFrame,
    first: DataFrame,
    second: DataFrame,
    keys: Sequence[str],
    terms: str = "terms",
    freqs: str = "freqs",
) -> DataFrame:
    """Songs whose primary or secondary genre differs between two lexicons.

    Both lexicons are tagged and matched in one pass, so the songs are
    scanned and shuffled once.  Columns: keys, primary_first,
    secondary_first, primary_second, secondary_second.
    """
    both = first.select("genre_ord", "genre", "keyword", F.lit(0).alias("lexicon_id")).unionByName(
        second.select("genre_ord", "genre", "keyword", F.lit(1).alias("lexicon_id"))
    )
    hits = song_hits(songs, both, keys, (), terms, freqs, tags=("lexicon_id",))

    def labels(lexicon_id: int) -> tuple[Column, Column]:
        own = F.filter("hits", lambda h: h["lexicon_id"] == lexicon_id)
        walk = _walk(_scores(own))
        return genre_name(walk["primary"]), genre_name(walk["secondary"])

    (p1, s1), (p2, s2) = labels(0), labels(1)
    compared = hits.select(
        *keys,
        p1.alias("primary_first"),
        s1.alias("secondary_first"),
        p2.alias("primary_second"),
        s2.alias("secondary_second"),
    )
    return compared.where(
        (F.col("primary_first") != F.col("primary_second")) | (F.col("secondary_first") != F.col("secondary_second"))
    )


def genre_gap_fill(tracks: DataFrame, lexicon: DataFrame, terms: str = "terms", freqs: str = "freqs") -> DataFrame:
    """Suggest a genre for each song without one, from the songs of its similar artists.

    Every song with a genre by one of the song's distinct similar artists is a vote.
    Returns track_id, suggested_genre (most votes, the earliest genre on ties, OTHER
    without votes), n_votes and n_all_votes, a row per song whose primary genre is OTHER.
    """
    songs = tracks.withColumn("song", F.monotonically_increasing_id())
    labelled = classify(songs, lexicon, ["song", "track_id"], ["similar_artists"], terms, freqs)
    artists = classify(tracks, lexicon, ["artist_id"], (), terms, freqs).where(F.col("primary_genre") != "OTHER")
    scored = GENRES[:N_SCORED]
    votes = artists.groupBy("artist_id").agg(*[F.count_if(F.col("primary_genre") == g).alias(g) for g in scored])
    similar = F.explode_outer(F.array_distinct("similar_artists")).alias("artist_id")
    asked = labelled.where(F.col("primary_genre") == "OTHER").select("song", "track_id", similar)
    counted = asked.join(votes, "artist_id", "left").groupBy("song", "track_id").agg(
        F.array(*[F.coalesce(F.sum(g), F.lit(0)) for g in scored]).alias("votes")
    )
    most = F.array_max("votes")
    winner = F.when(most > 0, genre_name(F.array_position("votes", most).cast("int") - 1)).otherwise("OTHER")
    return counted.select(
        "track_id",
        winner.alias("suggested_genre"),
        most.alias("n_votes"),
        F.aggregate("votes", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_all_votes"),
    )
