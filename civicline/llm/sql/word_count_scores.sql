-- Each document's log10 probability under the training documents' word counts; '' is the end.
WITH tokens AS (
  SELECT doc_id,
    -- CRC-32 of the id's digits, a bit at a time.
    xor(list_reduce(
      flatten([[(ascii(c) >> b) & 1 FOR b IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
      lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
      4294967295
    ), 4294967295) % 5 = 1 AS held_out,
    unnest(list_append(regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+'
    ), '')) AS token
  FROM documents
), counts AS (
  SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
  SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
  sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
