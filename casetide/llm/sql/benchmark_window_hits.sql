-- Every benchmark window looked up at every position of every document.
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), tokens AS (
    SELECT is_item, id, len(words) AS total, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS next_words
    FROM tokens
), passages AS (
    SELECT id AS item_id, next_words AS passage, len(next_words) AS width
    FROM ahead
    WHERE is_item AND len(next_words) = least(total, 10)
), stretches AS (
    SELECT id, place, next_words, unnest((SELECT list(DISTINCT width) FROM passages)) AS tried
    FROM ahead
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM stretches JOIN passages ON passage = next_words[1:tried]
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
