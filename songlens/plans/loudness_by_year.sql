-- loudness_by_year: the expected rows, in DuckDB SQL over the song tables.
SELECT year, avg(loudness::DOUBLE) AS avg_loudness FROM tracks WHERE year IS NOT NULL AND year <> 0 AND loudness IS NOT NULL GROUP BY year
