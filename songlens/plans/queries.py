"""Queries over the song tables of a data folder.

Each function takes a SparkSession and the folder holding the tables
(``song_lines``, ``tracks``, ``genre_terms`` as Parquet) and returns a
DataFrame; nothing is collected.

``song_lines`` holds raw song records, one row per delivered line with its
file_path and line_no; ``tracks`` holds typed songs; ``genre_terms`` is a
hand-kept keyword lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens import lexicon as lx
from songlens.operators import associations, audio, comparison, crossover, deliveries, estimates, genres
from songlens.operators import history, influence, quality, recordings, similarity, sketches
from songlens.plans import revisions
from songlens.plans.songs import LINE_KEYS, line_numbers, line_terms, track_terms
from songlens.runtime import store, temporary_tables
from songlens.sources import records
from songlens.sources.tables import read_table

SELECTED_FIELDS = ("year", "loudness", "mode", "tempo", "artist_terms", "artist_terms_freq")
GENRE_OF_INTEREST = "JAZZ"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_lines")


def _tracks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracks")


def _default_lexicon(spark: SparkSession) -> DataFrame:
    return lx.default_lexicon(spark)


# Raw song lines: checking, cutting and typing.

def parse_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed song lines cut into their 54 raw text fields."""
    return records.parse_songs(_lines(spark, folder))


def validate_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Every song line with the reason it is unusable ('empty', 'too_few_fields') or null."""
    return records.validate_songs(_lines(spark, folder))


def validate_songs_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Song lines unchanged, failing the job on the first empty or short line."""
    return records.check_well_formed(_lines(spark, folder).select("file_path", "line_no", "line"))


def select_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Year, loudness, mode, tempo and the term lists of well-formed lines, as raw text."""
    return records.parse_songs(_lines(spark, folder), fields=SELECTED_FIELDS)


def cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Year and mode as int, loudness and tempo as float32 (null where not a number)."""
    return records.cast_fields(_lines(spark, folder))


def split_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The artist terms of well-formed lines as lists."""
    line = F.col("line")
    return _lines(spark, folder).where(records.well_formed(line)).select(
        *LINE_KEYS, records.typed_field(line, "artist_terms").alias("terms")
    )


def split_ints(spark: SparkSession, folder: str) -> DataFrame:
    """The tag counts of well-formed lines as int lists (null if a token is not an int)."""
    line = F.col("line")
    return _lines(spark, folder).where(records.well_formed(line)).select(
        *LINE_KEYS, records.typed_field(line, "artist_mbtags_count").alias("counts")
    )


def split_floats(spark: SparkSession, folder: str) -> DataFrame:
    """The term frequencies of well-formed lines as float32 lists (null if a token is not a number)."""
    from songlens.functions.lists import split_floats as to_floats

    line = F.col("line")
    return _lines(spark, folder).where(records.well_formed(line)).select(
        *LINE_KEYS, to_floats(records.raw_field(line, "artist_terms_freq")).alias("freqs")
    )


# Raw song lines: quality reports.

def bad_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines per delivered file and reason."""
    return quality.bad_line_summary(_lines(spark, folder))


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts delivered more than once."""
    return quality.duplicate_lines_report(_lines(spark, folder))


def delivery_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, bad lines, landing time and repeated content of each delivered file."""
    return quality.delivery_inventory(_lines(spark, folder))


def term_list_check(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose frequency list does not line up with their term list."""
    parsed = records.parse_songs(_lines(spark, folder), fields=("track_id", "artist_terms", "artist_terms_freq"))
    return quality.term_list_check(parsed)


# Raw song lines: genres.

def _line_labels(spark: SparkSession, folder: str, lexicon: DataFrame, carry: tuple[str, ...] = (), where=None) -> DataFrame:
    songs = line_terms(_lines(spark, folder), *LINE_KEYS, carry=carry)
    if where is not None:
        songs = songs.where(where)
    return genres.classify(songs, lexicon, [*LINE_KEYS, "track_id"], carry)


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, songs and weight of each default keyword over the classifiable lines."""
    songs = line_terms(_lines(spark, folder), *LINE_KEYS)
    return genres.keyword_hits(songs, _default_lexicon(spark))


def unmatched_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Artist terms of well-formed lines that contain no default keyword."""
    line = F.col("line")
    songs = _lines(spark, folder).where(records.well_formed(line)).select(
        records.typed_field(line, "artist_terms").alias("terms")
    )
    return genres.unmatched_terms(songs, _default_lexicon(spark))


def genre_share(spark: SparkSession, folder: str) -> DataFrame:
    """Songs and share of all labelled songs per primary genre."""
    return crossover.genre_share(_line_labels(spark, folder, _default_lexicon(spark)))


def genre_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Songs per known year and primary genre, with the share of that year's songs."""
    labels = _line_labels(spark, folder, _default_lexicon(spark), carry=("year",), where=F.col("year") != 0)
    counts = labels.groupBy("year", "primary_genre").agg(F.count(F.lit(1)).alias("n_songs"))
    return crossover.share_within(counts, "year")


def loudness_trend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loudness per known year and primary genre."""
    labels = _line_labels(spark, folder, _default_lexicon(spark), carry=("year", "loudness"), where=F.col("year") != 0)
    return audio.loudness_by_year_counted(labels, "primary_genre").select(
        "year", "primary_genre", "n_songs", "avg_loudness"
    )


def artist_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Songs and share per artist and primary genre: artist_id, primary_genre, n_songs, share.

    Songs are counted per (artist, genre) before the per-artist share is
    taken, so an artist holding a large part of all lines reaches the
    share step as at most 16 rows.
    """
    labels = _line_labels(spark, folder, _default_lexicon(spark), carry=("artist_id",))
    counts = labels.groupBy("artist_id", "primary_genre").agg(F.count(F.lit(1)).alias("n_songs"))
    return crossover.share_within(counts, "artist_id")


def _hand_kept_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return lx.accepted_lexicon(read_table(spark, folder, "genre_terms"))


def lexicon_check(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each distinct entry of the hand-kept lexicon."""
    return lx.lexicon_check(read_table(spark, folder, "genre_terms"))


def classify_with_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and secondary genre of each classifiable line under the hand-kept lexicon."""
    return _line_labels(spark, folder, _hand_kept_lexicon(spark, folder))


def crossover_with_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Crossover matrix of the song lines under the hand-kept lexicon."""
    labels = _line_labels(spark, folder, _hand_kept_lexicon(spark, folder))
    return crossover.matrix_columns(crossover.crossover_matrix(crossover.genre_pair_counts(labels)))


def keyword_hits_with_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, songs and weight of each accepted hand-kept lexicon entry over the classifiable lines."""
    songs = line_terms(_lines(spark, folder), *LINE_KEYS)
    return genres.keyword_hits(songs, _hand_kept_lexicon(spark, folder))


def lexicon_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose genres change from the default lexicon to the hand-kept one.

    Columns: file_path, line_no, track_id, primary_default, secondary_default,
    primary_hand_kept, secondary_hand_kept.
    """
    songs = line_terms(_lines(spark, folder), *LINE_KEYS)
    hand_kept = lx.accepted_lexicon(read_table(spark, folder, "genre_terms"))
    changed = genres.compare_lexicons(songs, lx.default_lexicon(spark), hand_kept, [*LINE_KEYS, "track_id"])
    return changed.select(
        *LINE_KEYS,
        "track_id",
        F.col("primary_first").alias("primary_default"),
        F.col("secondary_first").alias("secondary_default"),
        F.col("primary_second").alias("primary_hand_kept"),
        F.col("secondary_second").alias("secondary_hand_kept"),
    )


def all_sources_loudness_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loudness per known year over the song lines and the tracks together."""
    from_lines = line_numbers(_lines(spark, folder)).where(
        F.col("year").isNotNull() & F.col("loudness").isNotNull()
    ).select("year", "loudness")
    from_tracks = _tracks(spark, folder).select("year", "loudness")
    both = from_lines.unionByName(from_tracks)
    return audio.loudness_by_year_counted(both).select("year", "n_songs", "avg_loudness")


# Tracks: the loudness and mode analyses.

def known_year(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks whose release year is known."""
    return audio.known_year(_tracks(spark, folder))


def label_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Minor and major tracks with their mode name."""
    return audio.label_mode(_tracks(spark, folder)).select("track_id", "mode", "mode_name", "loudness", "tempo")


def loudness_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loudness per known year."""
    return audio.loudness_by_year(_tracks(spark, folder))


def sort_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loudness per known year, in ascending year order."""
    return audio.sort_trend(audio.loudness_by_year(_tracks(spark, folder)))


def loudness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Minor and major songs per whole decibel."""
    return audio.loudness_histogram(_tracks(spark, folder))


def tempo_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Minor and major songs per tempo class."""
    return audio.tempo_histogram(_tracks(spark, folder))


def sort_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Both histograms in one result, ordered by measure, mode and bucket."""
    return audio.sort_histogram(audio.histograms(_tracks(spark, folder)))


def round_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Loudness and tempo rounded half up."""
    return audio.round_measures(_tracks(spark, folder), "track_id")


def tempo_class(spark: SparkSession, folder: str) -> DataFrame:
    """Tempo class of each track with a tempo."""
    return audio.tempo_classes(_tracks(spark, folder), "track_id")


def loudness_trend_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mean loudness per known year for minor and for major tracks."""
    return audio.loudness_by_year_and_mode(_tracks(spark, folder))


def track_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks delivered more than once and whether the copies agree."""
    return quality.track_copies(_tracks(spark, folder))


def export_histograms(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the four histogram series of the tracks to ``out`` and return them as read back."""
    return audio.export_histograms(audio.series_histograms(_tracks(spark, folder)), out)


# Tracks: genres and crossover.

def _track_labels(spark: SparkSession, folder: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return genres.classify(track_terms(_tracks(spark, folder)), _default_lexicon(spark), ["track_id"], carry)


def explode_terms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per track and artist term position, with its frequency."""
    return genres.explode_terms(track_terms(_tracks(spark, folder)), ["track_id"])


def match_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each track term paired with every default keyword it contains."""
    terms = genres.explode_terms(track_terms(_tracks(spark, folder)), ["track_id"])
    return genres.match_keywords(terms, _default_lexicon(spark)).select(
        "track_id", "pos", "term", "freq", "genre_ord", "keyword"
    )


def genre_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Float32 keyword score of each track per matched genre."""
    return genres.genre_scores(track_terms(_tracks(spark, folder)), _default_lexicon(spark), ["track_id"])


def primary_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Primary genre of each classifiable track."""
    return _track_labels(spark, folder).select("track_id", "primary_genre")


def secondary_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and secondary genre of each classifiable track."""
    return _track_labels(spark, folder)


def songs_in_genre(spark: SparkSession, folder: str, genre: str = GENRE_OF_INTEREST) -> DataFrame:
    """Classified tracks whose primary genre is ``genre`` (JAZZ by default)."""
    return genres.songs_in_genre(_track_labels(spark, folder), genre)


def genre_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per primary and secondary genre pair."""
    return crossover.genre_pair_counts(_track_labels(spark, folder))


def genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per primary genre."""
    return crossover.genre_totals(_track_labels(spark, folder))


def crossover_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each seen genre pair as a percentage of its primary genre's tracks."""
    return crossover.crossover_share(crossover.genre_pair_counts(_track_labels(spark, folder)))


def densify_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """All 256 genre pairs with their track counts."""
    dense = crossover.densify_pairs(crossover.genre_pair_counts(_track_labels(spark, folder)))
    return dense.select("primary_genre", "secondary_genre", "n_songs")


def crossover_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 x 16 crossover matrix of the tracks."""
    pairs = crossover.genre_pair_counts(_track_labels(spark, folder))
    return crossover.matrix_columns(crossover.crossover_matrix(pairs))


def crossover_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide crossover report of the tracks, cells to two decimals."""
    pairs = crossover.genre_pair_counts(_track_labels(spark, folder))
    return crossover.crossover_table(crossover.crossover_matrix(pairs))


def tempo_histogram_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks per primary genre and tempo class."""
    labels = _track_labels(spark, folder, carry=("tempo",))
    return (
        labels.where(F.col("tempo").isNotNull())
        .groupBy("primary_genre", audio.tempo_bucket(F.col("tempo")).alias("tempo_class"))
        .agg(F.count(F.lit(1)).alias("n_songs"))
    )


def mode_share_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Minor and major tracks per primary genre and the major share."""
    labels = _track_labels(spark, folder, carry=("mode",)).where(F.col("mode").isin(0, 1))
    counts = labels.groupBy("primary_genre").agg(
        F.count(F.when(F.col("mode") == 0, 1)).alias("n_minor"),
        F.count(F.when(F.col("mode") == 1, 1)).alias("n_major"),
    )
    return counts.withColumn("major_share", F.col("n_major") / (F.col("n_minor") + F.col("n_major")))


def resend_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each resent file that differ from the file it replaces, with both line numbers."""
    return quality.resend_gaps(read_table(spark, folder, "deliveries"), read_table(spark, folder, "delivery_lines"))


def current_corpus_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The song corpus in force, one line per track, also written to ``out`` as song files."""
    return deliveries.current_corpus_job(
        read_table(spark, folder, "deliveries"), read_table(spark, folder, "delivery_lines"), out
    )


def corpus_history_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Every past state of the song corpus: a row per track and version, written to ``out`` as a table."""
    return history.corpus_history_job(*_deliveries(spark, folder), out)


def field_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """How often later deliveries correct each field of a song, and how long the earlier value stood."""
    return history.field_corrections(history.corpus_history(*_deliveries(spark, folder)))


def mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Means, spread and largest gap between minor and major tracks in loudness and tempo."""
    return comparison.mode_comparison(_tracks(spark, folder))


def loudness_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Decibels per year by which tracks got louder, overall and per primary genre."""
    return comparison.loudness_growth(_track_labels(spark, folder, carry=("year", "loudness")))


def loudness_mix_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's change in mean loudness, split into louder genres and a shift between genres."""
    return comparison.loudness_mix_effect(_track_labels(spark, folder, carry=("year", "loudness")))


def genre_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested genre for each track without one, from the tracks of similar artists."""
    return genres.genre_gap_fill(track_terms(_tracks(spark, folder)), _default_lexicon(spark))


def _deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "deliveries"), read_table(spark, folder, "delivery_lines")


def results_revision_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each result of the three analyses before and after resends, corrections and repeats are settled."""
    return revisions.results_revision(*_deliveries(spark, folder))


def year_estimate_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """An estimated release year for each song in force, learnt from the other songs.

    ``<out>/years`` holds the estimates and ``<out>/error`` how far they lie from the known years; a rerun replaces both.
    """
    register, lines = _deliveries(spark, folder)
    fields = [records.typed_field(F.col("line"), name).alias(name) for name in ("track_id", "artist_id", "year", "loudness")]
    with temporary_tables(spark):
        songs = store(lines.join(deliveries.lines_in_force(register, lines), list(deliveries.PLACE)).select(*fields))
        estimates.estimate_years(songs).write.mode("overwrite").parquet(f"{out}/years")
    years = spark.read.parquet(f"{out}/years")
    estimates.estimate_error(years).write.mode("overwrite").parquet(f"{out}/error")
    return years


def artist_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the tracks' lists of similar artists lead to each artist."""
    return influence.artist_influence(_tracks(spark, folder))


def similar_songs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tracks nearest in timbre to each track."""
    return similarity.similar_songs(_tracks(spark, folder))


def _line_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Typed fields of the well-formed song lines."""
    lines = _lines(spark, folder).where(records.well_formed(F.col("line")))
    return lines.select(*[records.typed_field(F.col("line"), name).alias(name) for name in fields])


def same_recording_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks of the song lines that are the same recording under different track ids."""
    return recordings.same_recordings(_line_fields(spark, folder, "track_id", "artist_name", "title", "duration"))


def term_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Artist terms of the song lines that go together, with the strength and certainty of each link."""
    songs = _line_fields(spark, folder, "artist_id", "artist_terms")
    return associations.term_associations(songs.withColumnRenamed("artist_terms", "terms"))


def term_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each artist term without a keyword, the terms with one that it goes with, the surest first."""
    return associations.term_suggestions(term_associations(spark, folder), _default_lexicon(spark))


def delivery_sketches(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Songs, artists and loudness percentiles per month of landing, from summaries kept in ``out``."""
    return sketches.monthly_figures(sketches.update_summaries(*_deliveries(spark, folder), out))
