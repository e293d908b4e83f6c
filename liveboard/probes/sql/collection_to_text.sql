SELECT eid, chunk_no, string_agg(comm, ' ' ORDER BY position) AS text FROM $collect_ordered GROUP BY ALL
