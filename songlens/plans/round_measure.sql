-- round_measure: the expected rows, in DuckDB SQL over the song tables.
SELECT track_id, loudness, tempo, (CASE WHEN isnan(loudness) THEN 0 WHEN floor(loudness::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(loudness::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(loudness::DOUBLE + 0.5) AS INTEGER) END) AS loudness_round, (CASE WHEN isnan(tempo) THEN 0 WHEN floor(tempo::DOUBLE + 0.5) >= 2147483647 THEN 2147483647 WHEN floor(tempo::DOUBLE + 0.5) <= -2147483648 THEN -2147483648 ELSE CAST(floor(tempo::DOUBLE + 0.5) AS INTEGER) END) AS tempo_round FROM tracks
