-- lexicon_changes: the expected rows, in DuckDB SQL over the song tables.
WITH lexicon_d(genre_ord, genre, keyword) AS (VALUES {default_keywords}),
lines_ok_d AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54),
raw_d AS (SELECT file_path, line_no, f[1] AS track_id, list_filter(string_split(f[15], ','), lambda t: t <> '') AS terms, list_filter(string_split(f[16], ','), lambda t: t <> '') AS ftok, (CASE WHEN regexp_full_match(f[54], '[+-]?[0-9]+') THEN TRY_CAST(f[54] AS INTEGER) END) AS year, (CASE WHEN regexp_full_match(f[29], '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN TRY_CAST(f[29] AS FLOAT) END) AS loudness, f[6] AS artist_id FROM lines_ok_d),
usable_d AS (SELECT row_number() OVER () AS sid, file_path, line_no, track_id, terms, list_transform(ftok, lambda x: TRY_CAST(x AS FLOAT)) AS freqs, year, loudness, artist_id FROM raw_d WHERE len(list_filter(ftok, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false))) = 0 AND len(ftok) >= len(terms)),
positions_d AS (SELECT sid, terms, freqs, unnest(range(len(terms))) AS pos FROM usable_d),
term_rows_d AS (SELECT sid, pos, terms[pos + 1] AS term, freqs[pos + 1] AS freq FROM positions_d),
hits_d AS (SELECT t.sid, l.genre_ord, t.pos, t.freq FROM term_rows_d t JOIN lexicon_d l ON contains(t.term, l.keyword)),
scores_d AS (SELECT sid, genre_ord, list_reduce(list_prepend(0::FLOAT, list(freq ORDER BY pos)), lambda a, b: (a + b)::FLOAT) AS score FROM hits_d GROUP BY sid, genre_ord),
ranked_d AS (SELECT * FROM scores_d WHERE score > 0 AND NOT isnan(score)),
prim_d AS (SELECT u.sid, u.file_path, u.line_no, u.track_id, u.year, u.loudness, u.artist_id, coalesce((SELECT r.genre_ord FROM ranked_d r WHERE r.sid = u.sid ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS p FROM usable_d u),
labels_d AS (SELECT x.*, coalesce((SELECT r.genre_ord FROM ranked_d r WHERE r.sid = x.sid AND r.genre_ord < x.p ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS s FROM prim_d x),
named_d AS (SELECT *, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[p + 1] AS primary_genre, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[s + 1] AS secondary_genre FROM labels_d),
genres_h(genre_ord, genre) AS (VALUES (0, 'ROCK'), (1, 'POP'), (2, 'HIP_HOP'), (3, 'EDM'), (4, 'JAZZ'), (5, 'FOLK'), (6, 'BLUES'), (7, 'FUNK'), (8, 'SOUL'), (9, 'AMBIENT'), (10, 'REGGAE'), (11, 'WORLD'), (12, 'LATIN'), (13, 'CLASSICAL'), (14, 'R_B'), (15, 'OTHER')),
accepted_h AS (SELECT DISTINCT genre, keyword FROM genre_terms WHERE genre IN (SELECT genre FROM genres_h) AND genre <> 'OTHER' AND keyword IS NOT NULL AND trim(keyword, ' ') <> ''),
lexicon_h AS (SELECT g.genre_ord, a.genre, a.keyword FROM accepted_h a JOIN genres_h g USING (genre)),
lines_ok_h AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54),
raw_h AS (SELECT file_path, line_no, f[1] AS track_id, list_filter(string_split(f[15], ','), lambda t: t <> '') AS terms, list_filter(string_split(f[16], ','), lambda t: t <> '') AS ftok, (CASE WHEN regexp_full_match(f[54], '[+-]?[0-9]+') THEN TRY_CAST(f[54] AS INTEGER) END) AS year, (CASE WHEN regexp_full_match(f[29], '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN TRY_CAST(f[29] AS FLOAT) END) AS loudness, f[6] AS artist_id FROM lines_ok_h),
usable_h AS (SELECT row_number() OVER () AS sid, file_path, line_no, track_id, terms, list_transform(ftok, lambda x: TRY_CAST(x AS FLOAT)) AS freqs, year, loudness, artist_id FROM raw_h WHERE len(list_filter(ftok, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false))) = 0 AND len(ftok) >= len(terms)),
positions_h AS (SELECT sid, terms, freqs, unnest(range(len(terms))) AS pos FROM usable_h),
term_rows_h AS (SELECT sid, pos, terms[pos + 1] AS term, freqs[pos + 1] AS freq FROM positions_h),
hits_h AS (SELECT t.sid, l.genre_ord, t.pos, t.freq FROM term_rows_h t JOIN lexicon_h l ON contains(t.term, l.keyword)),
scores_h AS (SELECT sid, genre_ord, list_reduce(list_prepend(0::FLOAT, list(freq ORDER BY pos)), lambda a, b: (a + b)::FLOAT) AS score FROM hits_h GROUP BY sid, genre_ord),
ranked_h AS (SELECT * FROM scores_h WHERE score > 0 AND NOT isnan(score)),
prim_h AS (SELECT u.sid, u.file_path, u.line_no, u.track_id, u.year, u.loudness, u.artist_id, coalesce((SELECT r.genre_ord FROM ranked_h r WHERE r.sid = u.sid ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS p FROM usable_h u),
labels_h AS (SELECT x.*, coalesce((SELECT r.genre_ord FROM ranked_h r WHERE r.sid = x.sid AND r.genre_ord < x.p ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS s FROM prim_h x),
named_h AS (SELECT *, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[p + 1] AS primary_genre, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[s + 1] AS secondary_genre FROM labels_h)
SELECT d.file_path, d.line_no, d.track_id, d.primary_genre AS primary_default, d.secondary_genre AS secondary_default,
  h.primary_genre AS primary_hand_kept, h.secondary_genre AS secondary_hand_kept
FROM named_d d JOIN named_h h USING (file_path, line_no)
WHERE d.primary_genre <> h.primary_genre OR d.secondary_genre <> h.secondary_genre
