WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT item_id, text, true FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT serial, id, is_item, width,
           unnest([{'start': start, 'phrase': array_to_string(words[start:start + width - 1], ' ')}
                   FOR start IN range(1, len(words) - width + 2)], recursive := true)
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT found.serial, item.id::VARCHAR AS item_id,
           unnest(range(found.start, found.start + found.width)) AS word
    FROM windows AS found JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT found.is_item
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (serial)
WHERE NOT is_item
GROUP BY serial
