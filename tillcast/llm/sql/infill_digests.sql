WITH hashed AS (SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, sha256('1:' || doc_id) AS digest,
                       [('0x' || substr(digest, start, 8))::bigint FOR start IN [1, 9, 17, 25]] AS h
                FROM documents),
     drawn AS (SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
                      CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                           WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
                      '<P>' || substr(body, 1, a) AS head, '<M>' || substr(body, a + 1, b - a) AS middle,
                      '<S>' || substr(body, b + 1) AS tail
               FROM hashed)
SELECT doc_id, n, form,
       CASE WHEN form != 'plain' THEN a END AS prefix_chars,
       CASE WHEN form != 'plain' THEN b - a END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE body END)
           AS output_sha256,
       sha256(body) AS restored_sha256
FROM drawn
