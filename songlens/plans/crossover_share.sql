-- crossover_share: the expected rows, in DuckDB SQL over the song tables.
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
pairs AS (SELECT primary_genre, secondary_genre, count(*) AS n_songs FROM named GROUP BY ALL)
SELECT primary_genre, secondary_genre, n_songs, (sum(n_songs) OVER (PARTITION BY primary_genre))::BIGINT AS total, n_songs * 100.0 / sum(n_songs) OVER (PARTITION BY primary_genre) AS pct FROM pairs
