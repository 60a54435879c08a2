WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
),
stretches AS MATERIALIZED (
    SELECT is_item, id, size, start, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM worded, sizes
        WHERE NOT is_item OR size = least(len(words), 13)
    )
),
hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM stretches doc JOIN stretches item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
),
hits AS (
    SELECT
        id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
