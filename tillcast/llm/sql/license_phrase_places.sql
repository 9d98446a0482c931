-- Per document: its words, and where the three base license phrases start.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS three,
           three || ' ' || lead(word, 3) OVER onward AS four
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place, CASE WHEN four = 'under the mit license' THEN 'mit'
                               WHEN four = 'apache license version 2' THEN 'apache-2'
                               WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS name
    FROM ahead WHERE name IS NOT NULL
)
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id
