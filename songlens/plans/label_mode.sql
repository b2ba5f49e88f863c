-- label_mode: the expected rows, in DuckDB SQL over the song tables.
SELECT track_id, mode, CASE mode WHEN 0 THEN 'minor' WHEN 1 THEN 'major' END AS mode_name, loudness, tempo FROM tracks WHERE mode IN (0, 1)
