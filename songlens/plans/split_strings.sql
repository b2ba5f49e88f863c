-- split_strings: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54)
SELECT file_path, line_no, list_filter(string_split(f[15], ','), lambda t: t <> '') AS terms FROM lines_ok
