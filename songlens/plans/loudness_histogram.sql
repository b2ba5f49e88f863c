-- loudness_histogram: the expected rows, in DuckDB SQL over the song tables.
SELECT CASE mode WHEN 0 THEN 'minor' WHEN 1 THEN 'major' END AS mode_name, (CASE WHEN isnan(loudness) THEN 0 WHEN floor(loudness::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(loudness::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(loudness::DOUBLE + 0.5) AS INTEGER) END) AS bucket, count(*) AS n_songs FROM tracks WHERE mode IN (0, 1) AND loudness IS NOT NULL GROUP BY ALL
