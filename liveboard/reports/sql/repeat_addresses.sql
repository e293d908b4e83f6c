WITH counted AS (
    SELECT ag_id, concat_ws(' ', estnum, edirpre, efeanme, efeatyp) AS address, count(DISTINCT eid) AS events
    FROM $latest_calls JOIN $comparable_addresses USING (eid)
    WHERE ag_id IS NOT NULL AND estnum IS NOT NULL AND efeanme IS NOT NULL
    GROUP BY ALL
)
SELECT
    ag_id, address,
    (row_number() OVER (PARTITION BY ag_id ORDER BY events DESC, address))::INTEGER AS rank_no,
    events
FROM counted
QUALIFY rank_no <= 10
