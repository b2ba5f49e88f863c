-- explode_terms: the expected rows, in DuckDB SQL over the song tables.
WITH s AS (SELECT track_id, coalesce(artist_terms, []) AS terms, artist_terms_freq AS freqs FROM tracks),
p AS (SELECT track_id, terms, freqs, unnest(CASE WHEN len(terms) = 0 THEN [NULL] ELSE range(len(terms)) END) AS pos FROM s)
SELECT track_id, pos::INTEGER AS pos, terms[pos + 1] AS term, CASE WHEN pos < len(freqs) THEN freqs[pos + 1] END AS freq FROM p
