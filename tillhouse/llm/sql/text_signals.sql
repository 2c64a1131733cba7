-- The measured columns of quality_verdicts, without the verdict.
WITH texts AS (SELECT * FROM {{document_words}}), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS content
    FROM texts
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 8)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
), measured AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           (SELECT count(DISTINCT place) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM measured
