SELECT hit_seq, row_no, CASE WHEN identified THEN 'no_search' ELSE 'missing_identity' END AS reason
FROM (SELECT *, row_number() OVER (ORDER BY hit_seq) AS row_no FROM parsed)
WHERE NOT identified OR (is_sale AND hit_seq NOT IN (SELECT hit_seq FROM by_arrival))
