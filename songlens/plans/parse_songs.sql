-- parse_songs: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54)
SELECT file_path, line_no,
  f[1] AS track_id,
  f[2] AS analysis_sample_rate,
  f[3] AS artist_7digitalid,
  f[4] AS artist_familiarity,
  f[5] AS artist_hotttnesss,
  f[6] AS artist_id,
  f[7] AS artist_latitude,
  f[8] AS artist_location,
  f[9] AS artist_longitude,
  f[10] AS artist_mbid,
  f[11] AS artist_mbtags,
  f[12] AS artist_mbtags_count,
  f[13] AS artist_name,
  f[14] AS artist_playmeid,
  f[15] AS artist_terms,
  f[16] AS artist_terms_freq,
  f[17] AS artist_terms_weight,
  f[18] AS audio_md5,
  f[19] AS bars_confidence,
  f[20] AS bars_start,
  f[21] AS beats_confidence,
  f[22] AS beats_start,
  f[23] AS danceability,
  f[24] AS duration,
  f[25] AS end_of_fade_in,
  f[26] AS energy,
  f[27] AS key,
  f[28] AS key_confidence,
  f[29] AS loudness,
  f[30] AS mode,
  f[31] AS mode_confidence,
  f[32] AS release,
  f[33] AS release_7digitalid,
  f[34] AS sections_confidence,
  f[35] AS sections_start,
  f[36] AS segments_confidence,
  f[37] AS segments_loudness_max,
  f[38] AS segments_loudness_max_time,
  f[39] AS segments_loudness_start,
  f[40] AS segments_pitches,
  f[41] AS segments_start,
  f[42] AS segments_timbre,
  f[43] AS similar_artists,
  f[44] AS song_hotttnesss,
  f[45] AS song_id,
  f[46] AS start_of_fade_out,
  f[47] AS tatums_confidence,
  f[48] AS tatums_start,
  f[49] AS tempo,
  f[50] AS time_signature,
  f[51] AS time_signature_confidence,
  f[52] AS title,
  f[53] AS track_7digitalid,
  f[54] AS year
FROM lines_ok
