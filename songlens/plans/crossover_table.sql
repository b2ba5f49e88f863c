-- crossover_table: the expected rows, in DuckDB SQL over the song tables.
WITH lexicon(genre_ord, genre, keyword) AS (VALUES {default_keywords}),
songs AS (SELECT row_number() OVER () AS sid, track_id, coalesce(artist_terms, []) AS terms, coalesce(artist_terms_freq, []) AS freqs, year, loudness, mode, tempo FROM tracks),
usable AS (SELECT * FROM songs WHERE len(freqs) >= len(terms)),
positions AS (SELECT sid, terms, freqs, unnest(range(len(terms))) AS pos FROM usable),
term_rows AS (SELECT sid, pos, terms[pos + 1] AS term, freqs[pos + 1] AS freq FROM positions),
hits AS (SELECT t.sid, l.genre_ord, t.pos, t.freq FROM term_rows t JOIN lexicon l ON contains(t.term, l.keyword)),
scores AS (SELECT sid, genre_ord, list_reduce(list_prepend(0::FLOAT, list(freq ORDER BY pos)), lambda a, b: (a + b)::FLOAT) AS score FROM hits GROUP BY sid, genre_ord),
ranked AS (SELECT * FROM scores WHERE score > 0 AND NOT isnan(score)),
prim AS (SELECT u.sid, u.track_id, u.year, u.loudness, u.mode, u.tempo, coalesce((SELECT r.genre_ord FROM ranked r WHERE r.sid = u.sid ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS p FROM usable u),
labels AS (SELECT x.*, coalesce((SELECT r.genre_ord FROM ranked r WHERE r.sid = x.sid AND r.genre_ord < x.p ORDER BY r.score DESC, r.genre_ord LIMIT 1), 15) AS s FROM prim x),
named AS (SELECT *, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[p + 1] AS primary_genre, list_value('ROCK', 'POP', 'HIP_HOP', 'EDM', 'JAZZ', 'FOLK', 'BLUES', 'FUNK', 'SOUL', 'AMBIENT', 'REGGAE', 'WORLD', 'LATIN', 'CLASSICAL', 'R_B', 'OTHER')[s + 1] AS secondary_genre FROM labels),
genres(genre_ord, genre) AS (VALUES (0, 'ROCK'), (1, 'POP'), (2, 'HIP_HOP'), (3, 'EDM'), (4, 'JAZZ'), (5, 'FOLK'), (6, 'BLUES'), (7, 'FUNK'), (8, 'SOUL'), (9, 'AMBIENT'), (10, 'REGGAE'), (11, 'WORLD'), (12, 'LATIN'), (13, 'CLASSICAL'), (14, 'R_B'), (15, 'OTHER')),
pairs AS (SELECT primary_genre, secondary_genre, count(*) AS n FROM named GROUP BY ALL),
grid AS (SELECT a.genre AS primary_genre, b.genre AS secondary_genre, a.genre_ord AS po, b.genre_ord AS so FROM genres a, genres b),
dense AS (SELECT g.*, coalesce(p.n, 0)::BIGINT AS n_songs FROM grid g LEFT JOIN pairs p USING (primary_genre, secondary_genre)),
matrix AS (SELECT *, (sum(n_songs) OVER (PARTITION BY primary_genre))::BIGINT AS total FROM dense),
cells AS (SELECT primary_genre, po, secondary_genre, CASE WHEN primary_genre = secondary_genre THEN '100.00' WHEN n_songs = 0 THEN '0.00' ELSE ((20000 * n_songs + total) // (2 * total) // 100)::VARCHAR || '.' || lpad(((20000 * n_songs + total) // (2 * total) % 100)::VARCHAR, 2, '0') END AS cell FROM matrix)
SELECT primary_genre, max(CASE WHEN secondary_genre = 'ROCK' THEN cell END) AS ROCK, max(CASE WHEN secondary_genre = 'POP' THEN cell END) AS POP, max(CASE WHEN secondary_genre = 'HIP_HOP' THEN cell END) AS HIP_HOP, max(CASE WHEN secondary_genre = 'EDM' THEN cell END) AS EDM, max(CASE WHEN secondary_genre = 'JAZZ' THEN cell END) AS JAZZ, max(CASE WHEN secondary_genre = 'FOLK' THEN cell END) AS FOLK, max(CASE WHEN secondary_genre = 'BLUES' THEN cell END) AS BLUES, max(CASE WHEN secondary_genre = 'FUNK' THEN cell END) AS FUNK, max(CASE WHEN secondary_genre = 'SOUL' THEN cell END) AS SOUL, max(CASE WHEN secondary_genre = 'AMBIENT' THEN cell END) AS AMBIENT, max(CASE WHEN secondary_genre = 'REGGAE' THEN cell END) AS REGGAE, max(CASE WHEN secondary_genre = 'WORLD' THEN cell END) AS WORLD, max(CASE WHEN secondary_genre = 'LATIN' THEN cell END) AS LATIN, max(CASE WHEN secondary_genre = 'CLASSICAL' THEN cell END) AS CLASSICAL, max(CASE WHEN secondary_genre = 'R_B' THEN cell END) AS R_B, max(CASE WHEN secondary_genre = 'OTHER' THEN cell END) AS OTHER FROM cells GROUP BY primary_genre, po ORDER BY po
