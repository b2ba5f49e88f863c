-- select_fields: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54)
SELECT file_path, line_no, f[54] AS year, f[29] AS loudness, f[30] AS mode, f[49] AS tempo, f[15] AS artist_terms, f[16] AS artist_terms_freq FROM lines_ok
