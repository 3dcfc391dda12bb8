-- Each document's figures, the boilerplate of its source that it holds, and the verdict.
WITH texts AS (
  SELECT doc_id, source, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), lines AS (
  SELECT *, regexp_replace(lower(line), '[^\pL\pN]+', '', 'g') AS content
  FROM (SELECT doc_id, source, md5(text) AS copy, unnest(string_split(text, chr(10))) AS line FROM texts)
), hosts AS (
  SELECT source, count(DISTINCT text) AS on_host FROM texts GROUP BY source
), boilerplate AS (
  SELECT lines.source, content, true AS gone
  FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
  WHERE content != ''
  GROUP BY lines.source, content, on_host
  HAVING count(DISTINCT copy) > greatest(3, 0.01 * on_host)
), by_lines AS (
  SELECT doc_id,
    count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
    count(gone) AS n_removed_lines,
    coalesce(sum(size) FILTER (gone) / sum(size), 0) AS removed_share
  FROM (
    SELECT doc_id, line, gone, length(lines.content) AS size,
      regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word
    FROM lines LEFT JOIN boilerplate
      ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.content = boilerplate.content
  )
  GROUP BY doc_id
), windows AS (
  SELECT doc_id, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along
    || ' ' || lead(word, 3) OVER along || ' ' || lead(word, 4) OVER along AS five_words
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
  WINDOW along AS (PARTITION BY doc_id ORDER BY start)
  QUALIFY five_words IS NOT NULL
), repeats AS (
  SELECT doc_id, count(DISTINCT place) AS n_repeat_words
  FROM (
    SELECT doc_id, unnest(range(start, start + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1)
  )
  GROUP BY doc_id
)
SELECT doc_id,
  len(words) AS n_words,
  length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
  n_dup_lines,
  coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
  n_words < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * n_words AS base_failed,
  NOT base_failed AND removed_share <= 0.5 AS kept,
  n_removed_lines,
  removed_share
FROM texts JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
