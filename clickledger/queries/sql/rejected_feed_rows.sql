SELECT file_id, object_key, row_no, CASE WHEN identified THEN 'no_search' ELSE 'missing_identity' END AS reason,
    hit_seq IN (SELECT hit_seq FROM by_arrival) AS credited_across_files
FROM parsed p JOIN checked_files USING (file_id)
WHERE NOT identified OR is_sale AND NOT EXISTS (
    FROM searches s WHERE s.file_id = p.file_id AND s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
)
