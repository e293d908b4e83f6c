SELECT *
FROM $open_call_keys JOIN (
    SELECT DISTINCT eid, estnum, edirpre, efeanme, efeatyp, xstreet1, xstreet2
    FROM $location_rows
    WHERE curent = 'T'
) USING (eid)
