WITH delivered AS (
    SELECT file_id, identified, is_purchase, revenue,
        is_sale AND bool_or(is_search) OVER (PARTITION BY visitor ORDER BY delivered_at, file_id, record_seq)
            AS credited
    FROM parsed JOIN checked_files USING (file_id)
),
counted AS (
    SELECT file_id, count(identified) AS total_rows,
        count(*) FILTER (NOT identified) AS skipped_rows,
        count(*) FILTER (identified AND is_purchase) AS purchase_rows,
        count(*) FILTER (credited) AS attributed_rows,
        coalesce(sum(revenue) FILTER (credited), 0)::DOUBLE AS attributed_revenue
    FROM checked_files LEFT JOIN delivered USING (file_id)
    WHERE accepted
    GROUP BY file_id
)
SELECT file_id, accepted, counted.* EXCLUDE (file_id) FROM checked_files LEFT JOIN counted USING (file_id)
