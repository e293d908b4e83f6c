SELECT eid, cdts, lin_grp, lin_ord, comm
FROM $allowed_lines ANTI JOIN (FROM $judged_lines WHERE blocked) USING (eid, cdts, lin_grp)
