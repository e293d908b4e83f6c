WITH
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS size, unnest([
        array_to_string(words[i:i + 12], ' ')
        FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS phrase
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0),
runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest([
        array_to_string(words[i:i + size - 1], ' ')
        FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (size, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
