WITH
shown AS (
    SELECT
        dense_rank() OVER (ORDER BY as_of) AS turn, as_of, unit_count,
        [coalesce(text, '') FOR text IN [ag_id, tycod, sub_tycod, ad_ts, udts, xdts, num_1, estnum,
            edirpre, efeanme, efeatyp, xstreet1, xstreet2, comments]] AS texts,
        [eid, esz, unit_count] AS numbers
    FROM published_boards
),
stayed AS (
    SELECT turn, count(*) AS n
    FROM (SELECT turn, texts, numbers FROM shown INTERSECT ALL SELECT turn + 1, texts, numbers FROM shown)
    GROUP BY turn
)
SELECT
    as_of,
    count(*) AS board_rows,
    sum(length(array_to_string(texts, '')))::BIGINT AS text_length,
    coalesce(sum(unit_count), 0)::BIGINT AS unit_total,
    count(*) - coalesce(n, 0) AS rows_added,
    lag(count(*), 1, 0) OVER (ORDER BY as_of) - coalesce(n, 0) AS rows_removed
FROM shown LEFT JOIN stayed USING (turn)
GROUP BY as_of, n
