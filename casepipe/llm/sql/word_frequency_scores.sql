-- Each document's tokens and their log10 probability under the smoothed word frequencies of four fifths of the corpus.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(crc32(doc_id::VARCHAR) % 5 = 1, false) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
), tokens AS (
    SELECT number, doc_id, held_out, unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['the end']) AS token
    FROM numbered
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY number, doc_id, held_out, train_tokens
