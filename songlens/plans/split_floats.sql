-- split_floats: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54), t AS (SELECT file_path, line_no, list_filter(string_split(f[16], ','), lambda t: t <> '') AS tk FROM lines_ok)
SELECT file_path, line_no, CASE WHEN len(list_filter(tk, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false))) = 0 THEN list_transform(tk, lambda x: TRY_CAST(x AS FLOAT)) END AS freqs FROM t
