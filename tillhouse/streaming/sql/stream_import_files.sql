SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'malformed') AS malformed_lines,
       count(*) FILTER (status IS NULL) AS skipped_lines, coalesce(sum(quantity), 0)::BIGINT AS units
FROM export_lines LEFT JOIN {{import_transaction_files}} USING (line_id)
WHERE source_name = 'transactions'
GROUP BY file_name
