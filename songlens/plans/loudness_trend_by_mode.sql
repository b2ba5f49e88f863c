-- loudness_trend_by_mode: the expected rows, in DuckDB SQL over the song tables.
SELECT year, CASE mode WHEN 0 THEN 'minor' WHEN 1 THEN 'major' END AS mode_name, count(*) AS n_songs, avg(loudness::DOUBLE) AS avg_loudness FROM tracks WHERE year IS NOT NULL AND year <> 0 AND loudness IS NOT NULL AND mode IN (0, 1) GROUP BY ALL
