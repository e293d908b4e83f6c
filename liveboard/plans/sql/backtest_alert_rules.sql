WITH boards AS $replay_cycles
SELECT
    eid, num_1, ad_ts, reason,
    min(as_of) AS notified_at,
    floor(epoch(min(as_of) - min(called_at)))::BIGINT AS seconds_after_call
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM $evaluated_boards)
GROUP BY eid, num_1, ad_ts, reason
