-- The unquoted fields of each export line in f; null unless there are seven well-formed ones.
SELECT *,
       CASE WHEN len(pieces) = 7 AND array_to_string(pieces, '') = line_text || ',' THEN [
           nullif(CASE WHEN piece[1] = '"' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END, '')
           FOR piece IN pieces
       ] END AS f
FROM (SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS pieces FROM export_lines)
