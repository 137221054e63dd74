-- The add-one columns of language_model_scores. The table `held_out` lists the ids not learnt from.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), 'the end')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
