"""Reports over the song corpus in force.  All deliveries and songs are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest
from songdata import song_line

from songlens.operators import deliveries as dv
from songlens.operators import comparison, estimates
from songlens.plans import jobs, queries, revisions
from songlens.sources.song_files import scan_lines

REGISTER = "delivery_id long, landed_at timestamp, replaces_id long"
LINES = "delivery_id long, line_no long, line string"
DAY = dt.datetime(2026, 1, 1)


def _song(track, year, loudness, mode=0, terms="jazz", **more):
    return song_line(track_id=track, year=year, loudness=loudness, mode=mode, tempo=100, artist_terms=terms, artist_terms_freq="1.0", **more)


def test_revised_results_show_both_sides(spark):
    register = spark.createDataFrame([(1, DAY, None), (2, DAY + dt.timedelta(1), 1)], REGISTER)
    old = [_song("A", 1999, -8), _song("B", 1999, -4), _song("C", 1980, -6, terms="rock")]
    new = [_song("A", 1999, -6), _song("B", 2001, -4)]
    lines = [(1, i, text) for i, text in enumerate(old)] + [(2, i, text) for i, text in enumerate(new)]
    result = revisions.results_revision(register, spark.createDataFrame(lines, LINES))
    got = {(r.analysis, r.series, r["item"]): (r.before, r.after) for r in result.collect()}
    assert got["loudness_trend", "", "1999"] == (-6.0, -6.0)
    assert got["loudness_trend", "", "2001"] == (-4.0, -4.0) and got["loudness_trend", "", "1980"] == (-6.0, None)
    assert got["mode_histograms", "MinorLoudness", "-8"] == (1.0, None) and got["mode_histograms", "MinorTempo", "108"] == (5.0, 2.0)
    assert got["genre_crossover", "JAZZ", "OTHER"] == (100.0, 100.0) and got["genre_crossover", "ROCK", "OTHER"] == (100.0, 0.0)
    assert sum(key[0] == "genre_crossover" for key in got) == 256


def test_both_sides_of_a_revision_equal_the_jobs_over_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    revised = {(r.analysis, r.series, r["item"]): (r.before, r.after) for r in queries.results_revision_job(spark, folder).collect()}
    queries.current_corpus_job(spark, folder, scratch)
    delivered = f"{scratch}/delivered"
    queries.read_table(spark, folder, "delivery_lines").select("line").write.option("lineSep", "\n").text(delivered)
    for side, root in enumerate((delivered, f"{scratch}/files")):
        wanted = {("loudness_trend", "", str(r.year)): r.avg_loudness for r in jobs.loudness_trend_job(spark, root).result.collect()}
        wanted |= {("mode_histograms", r.series, str(r.bucket)): r.n_songs for r in jobs.mode_histograms_job(spark, root).result.collect()}
        matrix = jobs.genre_crossover_job(spark, root).result.collect()
        wanted |= {("genre_crossover", r.primary_genre, r.secondary_genre): r.pct for r in matrix}
        own = {key: values[side] for key, values in revised.items() if values[side] is not None}
        assert own.keys() == wanted.keys()
        assert own == pytest.approx(wanted, nan_ok=True)
    assert scan_lines(spark, delivered).count() > scan_lines(spark, f"{scratch}/files").count()


def _estimates(spark, rows):
    songs = spark.createDataFrame(rows, "track_id string, artist_id string, year int, loudness float")
    return {r.track_id: (r.known_year, r.year_estimate) for r in estimates.estimate_years(songs).collect()}


def test_a_songs_own_year_has_no_influence_on_its_estimate(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        artist = rng.randrange(40)
        rows.append((f"T{i}", rng.choice([f"A{artist}", f"A{artist}", ""]), rng.choice([0, 1950 + artist + rng.randint(-3, 3)]), rng.choice([-20.0 + artist / 3, None, float("nan")])))
    before = _estimates(spark, rows)
    for i, year in ((3, 1901), (10, 2100), (20, 0)):
        changed = [*rows[:i], (*rows[i][:2], year, rows[i][3]), *rows[i + 1 :]]
        assert _estimates(spark, changed)[f"T{i}"][1] == pytest.approx(before[f"T{i}"][1], abs=1e-6)
    known = {t: y for t, (y, _) in before.items() if y}
    for track, (_, estimate) in before.items():
        others = [y for t, y in known.items() if t != track]
        assert min(others) <= estimate <= max(others)


def test_years_of_few_songs(spark):
    assert _estimates(spark, [("A", "X", 1990, -5.0), ("B", "X", 0, -5.0), ("C", None, 3000, None)]) == {
        "A": (1990, None), "B": (None, 1990.0), "C": (None, 1990.0),
    }
    assert _estimates(spark, [("A", "X", 0, -5.0)]) == {"A": (None, None)}


def test_year_estimates_beat_the_mean_and_the_artists_other_songs(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    years = queries.year_estimate_job(spark, folder, scratch)
    assert years.columns == ["track_id", "known_year", "year_estimate"]
    register, lines = (queries.read_table(spark, folder, n) for n in ("deliveries", "delivery_lines"))
    corpus = dv.current_corpus(register, lines).where("reason is null")
    rows = corpus.selectExpr("track_id", "split(line, '\t')[5] AS artist").join(years, "track_id").toPandas()
    assert len(rows) == years.count() == corpus.count()
    known = rows[rows["known_year"].notna()]
    mean = known["known_year"].mean()
    total, n = (known.groupby("artist")["known_year"].transform(f) for f in ("sum", "count"))
    other = ((total - known["known_year"]) / (n - 1).where(n > 1)).fillna(mean)
    error = lambda guess: statistics.fmean((known["known_year"] - guess) ** 2) ** 0.5
    assert error(known["year_estimate"]) < min(error(mean), error(other))
    (reported,) = spark.read.parquet(f"{scratch}/error").collect()
    assert reported.n_songs == len(known) and reported.root_mean_square == pytest.approx(error(known["year_estimate"]))


def test_changes_in_loudness_are_split_into_louder_genres_and_mix(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1990, 1991, 1995, 2003]), rng.uniform(-20, 0), rng.choice(["JAZZ", "ROCK", "OTHER"])) for _ in range(60)]
    rows += [(2010, -3.0, "FOLK"), (0, 5.0, "ROCK"), (None, 5.0, "ROCK"), (1990, None, "ROCK"), (1980, float("nan"), "ROCK")]
    songs = spark.createDataFrame(rows, "year int, loudness double, primary_genre string")
    got = {r.year: tuple(r)[1:] for r in comparison.loudness_mix_effect(songs).collect()}
    by_year = {}
    for year, loudness, genre in rows:
        if year and loudness is not None and loudness == loudness:
            by_year.setdefault(year, []).append((genre, loudness))
    years = sorted(by_year)
    assert sorted(got) == years[1:]
    for then, now in zip(years, years[1:], strict=False):
        louder = mix = 0
        for genre in {g for y in (then, now) for g, _ in by_year[y]}:
            own = [[x for g, x in by_year[y] if g == genre] for y in (then, now)]
            share = [len(x) / len(by_year[y]) for x, y in zip(own, (then, now), strict=True)]
            mean = [statistics.fmean(x or own[1 - i]) for i, x in enumerate(own)]
            louder += sum(share) / 2 * (mean[1] - mean[0])
            mix += (share[1] - share[0]) * sum(mean) / 2
        change = statistics.fmean(x for _, x in by_year[now]) - statistics.fmean(x for _, x in by_year[then])
        assert got[now] == pytest.approx((then, len(by_year[now]), change, louder, mix)) and louder + mix == pytest.approx(change)
