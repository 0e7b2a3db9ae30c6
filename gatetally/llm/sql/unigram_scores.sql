-- Each document under the smoothed word counts of nine tenths of the documents.
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- The CRC-32 of the id's digits, a bit at a time.
        SELECT *, xor(list_reduce(
            flatten([[ascii(digit) >> place & 1 FOR place IN range(8)]
                     FOR digit IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, incoming: xor(crc >> 1, (xor(crc, incoming) & 1) * 3988292384),
            4294967295), 4294967295) % 10 = 0 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
