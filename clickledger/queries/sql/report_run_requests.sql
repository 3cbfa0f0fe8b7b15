WITH asked AS (
    SELECT DISTINCT *, coalesce(nullif(input_key, ''), nullif(default_key, '')) AS input_file FROM run_requests
),
sizes AS (
    SELECT p.file_id, count(DISTINCT (p.search_domain, p.search_keyword)) AS touches
    FROM by_arrival p JOIN searches s ON s.hit_seq = p.search_seq AND s.file_id = p.file_id
    GROUP BY p.file_id
),
dated AS (
    SELECT *, CASE WHEN accepted THEN coalesce(last_day, requested_at::DATE) END AS report_date
    FROM asked
    LEFT JOIN checked_files ON object_key = input_file
    LEFT JOIN sizes USING (file_id)
    LEFT JOIN (SELECT file_id, max(day) AS last_day FROM parsed GROUP BY file_id) USING (file_id)
)
SELECT request_id,
    CASE WHEN input_file IS NULL THEN 400 WHEN accepted THEN 200 ELSE 500 END AS status,
    CASE
        WHEN input_file IS NULL THEN 'no_input'
        WHEN accepted IS NULL THEN 'not_found'
        WHEN NOT accepted THEN 'missing_columns'
    END AS error,
    input_file,
    output_prefix || '/' || report_date || '_SearchKeywordPerformance.tab' AS output_file,
    report_date,
    CASE WHEN accepted THEN coalesce(touches, 0) END AS keywords_found
FROM dated
