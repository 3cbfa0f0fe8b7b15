WITH credited AS (
    SELECT p.* FROM by_arrival p JOIN searches s ON s.hit_seq = p.search_seq AND s.file_id = p.file_id
),
dates AS (
    SELECT file_id, coalesce(max(day), delivered_at::DATE) AS report_date
    FROM parsed JOIN checked_files USING (file_id)
    GROUP BY file_id, delivered_at
)
SELECT file_id, report_date,
    row_number() OVER (PARTITION BY file_id ORDER BY sum(revenue) DESC, search_domain, search_keyword) AS report_rank,
    search_domain, search_keyword, round(sum(revenue), 2)::DOUBLE AS revenue
FROM credited JOIN dates USING (file_id)
GROUP BY file_id, report_date, search_domain, search_keyword
