WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), words AS (
    SELECT doc_id, item_id, text_no, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM (SELECT *, row_number() OVER () AS text_no FROM split)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM words
), windows AS (
    SELECT item_id, phrase FROM ahead WHERE doc_id IS NULL AND len(phrase) = least(size, 10)
), hits AS (
    SELECT doc_id, windows.item_id, unnest(range(start, start + n)) AS place
    FROM (SELECT doc_id, start, n, phrase[:n] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS n FROM windows)
          WHERE doc_id IS NOT NULL AND len(phrase) >= n) JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
