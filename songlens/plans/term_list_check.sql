-- term_list_check: the expected rows, in DuckDB SQL over the song tables.
WITH lines_ok AS (SELECT file_path, line_no, line, string_split(line, chr(9)) AS f FROM song_lines WHERE line <> '' AND len(string_split(line, chr(9))) >= 54), t AS (SELECT file_path, line_no, f[1] AS track_id, list_filter(string_split(f[15], ','), lambda t: t <> '') AS terms, list_filter(string_split(f[16], ','), lambda t: t <> '') AS freqs FROM lines_ok),
c AS (SELECT file_path, line_no, track_id, len(terms)::INTEGER AS n_terms, len(freqs)::INTEGER AS n_freqs,
  CASE WHEN len(freqs) < len(terms) THEN 'too_few_freqs' WHEN len(list_filter(freqs, lambda x: NOT coalesce(regexp_full_match(x, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false))) > 0 THEN 'bad_freq' WHEN len(freqs) > len(terms) THEN 'extra_freqs' END AS problem FROM t)
SELECT * FROM c WHERE problem IS NOT NULL
