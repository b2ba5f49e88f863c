-- unmatched_terms: the expected rows, in DuckDB SQL over the song tables.
WITH lexicon(genre_ord, genre, keyword) AS (VALUES {default_keywords}),
lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54),
s AS (SELECT row_number() OVER () AS sid, list_filter(string_split(f[15], ','), lambda t: t <> '') AS terms FROM lines_ok),
t AS (SELECT sid, unnest(terms) AS term FROM s)
SELECT term, count(DISTINCT sid) AS n_songs, count(*) AS n_occurrences FROM t WHERE NOT EXISTS (SELECT 1 FROM lexicon l WHERE contains(t.term, l.keyword)) GROUP BY term
