WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS pieces FROM documents
), numbered AS (
  SELECT doc_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place, len(pieces) AS total
  FROM split
), windowed AS (
  SELECT *, string_agg(word, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
  FROM numbered
), judged AS (
  SELECT *, place + 19 <= total
    AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS opens_repeat
  FROM windowed
), covered AS (
  SELECT doc_id, place, word, bool_or(opens_repeat) OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
  FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
