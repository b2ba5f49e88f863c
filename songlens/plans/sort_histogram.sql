-- sort_histogram: the expected rows, in DuckDB SQL over the song tables.
SELECT * FROM (
  SELECT 'loudness' AS measure, CASE mode WHEN 0 THEN 'minor' WHEN 1 THEN 'major' END AS mode_name, (CASE WHEN isnan(loudness) THEN 0 WHEN floor(loudness::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(loudness::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(loudness::DOUBLE + 0.5) AS INTEGER) END) AS bucket, count(*) AS n_songs FROM tracks WHERE mode IN (0, 1) AND loudness IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'tempo' AS measure, CASE mode WHEN 0 THEN 'minor' WHEN 1 THEN 'major' END AS mode_name, (CASE WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) IS NULL THEN NULL WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 20 THEN 20 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 40 THEN 40 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 60 THEN 60 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 66 THEN 66 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 76 THEN 76 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 80 THEN 80 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 108 THEN 108 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 110 THEN 110 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 124 THEN 124 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 139 THEN 139 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 168 THEN 168 WHEN (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) < 200 THEN 200 ELSE 270 END) AS bucket, count(*) AS n_songs FROM tracks WHERE mode IN (0, 1) AND tempo IS NOT NULL GROUP BY ALL
) ORDER BY measure, mode_name, bucket
