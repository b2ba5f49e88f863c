-- validate_songs: the expected rows, in DuckDB SQL over the song tables.
SELECT file_path, line_no, line, CASE WHEN line = '' THEN 'empty' WHEN len(string_split(line, chr(9))) < 54 THEN 'too_few_fields' END AS error FROM song_lines
