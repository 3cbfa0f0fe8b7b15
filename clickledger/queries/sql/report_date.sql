SELECT coalesce(max(day), DATE '2025-04-01') AS report_date FROM parsed
