SELECT count(*) AS total_rows,
    count(*) FILTER (NOT identified) AS skipped_rows,
    count(*) FILTER (identified AND is_purchase) AS purchase_rows,
    (SELECT count(*) FROM by_arrival) AS attributed_rows,
    coalesce(max(day), DATE '2025-04-01') AS report_date
FROM parsed
