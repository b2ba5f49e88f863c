-- lexicon_check: the expected rows, in DuckDB SQL over the song tables.
WITH genres(genre_ord, genre) AS (VALUES (0, 'ROCK'), (1, 'POP'), (2, 'HIP_HOP'), (3, 'EDM'), (4, 'JAZZ'), (5, 'FOLK'), (6, 'BLUES'), (7, 'FUNK'), (8, 'SOUL'), (9, 'AMBIENT'), (10, 'REGGAE'), (11, 'WORLD'), (12, 'LATIN'), (13, 'CLASSICAL'), (14, 'R_B'), (15, 'OTHER'))
SELECT genre, keyword,
  CASE WHEN genre IS NULL OR genre NOT IN (SELECT genre FROM genres) THEN 'unknown_genre'
       WHEN keyword IS NULL OR trim(keyword, ' ') = '' THEN 'no_keyword'
       WHEN genre = 'OTHER' THEN 'other_genre' ELSE 'accepted' END AS status,
  count(*) AS n_entries
FROM genre_terms GROUP BY genre, keyword
