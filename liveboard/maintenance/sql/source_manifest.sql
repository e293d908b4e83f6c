SELECT
    source_table,
    count(arrived_at) AS row_count,
    count(arrived_at) - count(eid) AS null_eid_rows,
    count(DISTINCT eid) AS events,
    sum(length(concat(
        num_1, ag_id, tycod, sub_tycod, ad_ts, udts, xdts, open_and_curent, estnum, edirpre,
        efeanme, efeatyp, xstreet1, xstreet2, curent, cdts, comm, unid, unit_status
    )))::BIGINT AS text_length,
    max(arrived_at) AS last_arrived_at
FROM $source_names LEFT JOIN $all_source_rows USING (source_table)
GROUP BY source_table
