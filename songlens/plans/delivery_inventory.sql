-- delivery_inventory: the expected rows, in DuckDB SQL over the song tables.
WITH f AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) AS n_lines,
         count(*) FILTER (WHERE line = '' OR len(string_split(line, chr(9))) < 54) AS n_bad_lines,
         list(line ORDER BY line_no) AS content
  FROM song_lines GROUP BY file_path),
firsts AS (
  SELECT file_path, first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS first_file FROM f)
SELECT f.file_path, f.landed_at, f.n_lines, f.n_bad_lines,
       CASE WHEN firsts.first_file <> f.file_path THEN firsts.first_file END AS repeat_of
FROM f JOIN firsts USING (file_path)
