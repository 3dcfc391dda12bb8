-- The groups of documents that are linked by a Jaccard similarity of 75% on five-word shingles.
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+'
  ) AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along,
    lead(word, 3) OVER along, lead(word, 4) OVER along) AS shingle
  FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
  WINDOW along AS (PARTITION BY doc_id ORDER BY start)
  QUALIFY start = 0 OR lead(word, 4) OVER along IS NOT NULL
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
  SELECT one.doc_id AS a, two.doc_id AS b, count(*) AS common
  FROM shingles one JOIN shingles two USING (shingle)
  GROUP BY a, b
), links AS MATERIALIZED (
  SELECT a, b
  FROM overlap JOIN sizes one ON a = one.doc_id JOIN sizes two ON b = two.doc_id
  WHERE 100 * common >= 75 * (one.n_shingles + two.n_shingles - common)
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM texts
  UNION
  SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
