-- known_year: the expected rows, in DuckDB SQL over the song tables.
SELECT * FROM tracks WHERE year IS NOT NULL AND year <> 0
