WITH dispatches AS (
    SELECT DISTINCT eid, num_1, ag_id, unid, status_at AS dispatched_at
    FROM $unit_rows
    WHERE unit_status = 'DP' AND unid IS NOT NULL AND status_at IS NOT NULL
        AND eid IS NOT NULL AND num_1 IS NOT NULL AND ag_id IS NOT NULL
),
versions AS (
    SELECT
        *,
        row_number() OVER newest_first AS age,
        [estnum, edirpre, efeanme, efeatyp]
            IS DISTINCT FROM first_value([estnum, edirpre, efeanme, efeatyp]) OVER newest_first AS corrected
    FROM $location_rows
    WINDOW newest_first AS (
        PARTITION BY eid ORDER BY arrived_at DESC, estnum DESC, edirpre DESC, efeanme DESC, efeatyp DESC
    )
)
SELECT dispatches.*, estnum, edirpre, efeanme, efeatyp, corrected
FROM dispatches LEFT JOIN versions ON versions.eid = dispatches.eid AND arrived_at <= dispatched_at
QUALIFY row_number() OVER (PARTITION BY dispatches.eid, num_1, ag_id, unid, dispatched_at ORDER BY age) = 1
