-- track_copies: the expected rows, in DuckDB SQL over the song tables.
SELECT track_id, count(*) AS n_rows,
  (count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_years,
  (count(DISTINCT loudness) + max(CASE WHEN loudness IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_loudness,
  count(DISTINCT row(track_id, analysis_sample_rate, artist_7digitalid, artist_familiarity, artist_hotttnesss, artist_id, artist_latitude, artist_location, artist_longitude, artist_mbid, artist_mbtags, artist_mbtags_count, artist_name, artist_playmeid, artist_terms, artist_terms_freq, artist_terms_weight, audio_md5, bars_confidence, bars_start, beats_confidence, beats_start, danceability, duration, end_of_fade_in, energy, key, key_confidence, loudness, mode, mode_confidence, release, release_7digitalid, sections_confidence, sections_start, segments_confidence, segments_loudness_max, segments_loudness_max_time, segments_loudness_start, segments_pitches, segments_start, segments_timbre, similar_artists, song_hotttnesss, song_id, start_of_fade_out, tatums_confidence, tatums_start, tempo, time_signature, time_signature_confidence, title, track_7digitalid, year)) = 1 AS identical
FROM tracks GROUP BY track_id HAVING count(*) > 1
