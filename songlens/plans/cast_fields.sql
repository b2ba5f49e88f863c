-- cast_fields: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54)
SELECT file_path, line_no, (CASE WHEN regexp_full_match(f[54], '[+-]?[0-9]+') THEN TRY_CAST(f[54] AS INTEGER) END) AS year, (CASE WHEN regexp_full_match(f[30], '[+-]?[0-9]+') THEN TRY_CAST(f[30] AS INTEGER) END) AS mode, (CASE WHEN regexp_full_match(f[29], '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN TRY_CAST(f[29] AS FLOAT) END) AS loudness, (CASE WHEN regexp_full_match(f[49], '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') THEN TRY_CAST(f[49] AS FLOAT) END) AS tempo FROM lines_ok
