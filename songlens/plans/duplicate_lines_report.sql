-- duplicate_lines_report: the expected rows, in DuckDB SQL over the song tables.
SELECT line, count(*) AS n_copies, count(DISTINCT file_path) AS n_files, min(landed_at) AS first_landed_at FROM song_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1
