WITH counted AS (
    SELECT f.file_id,
        count(*) FILTER (surplus < 0) AS short_rows,
        count(*) FILTER (surplus > 0) AS long_rows,
        count(*) FILTER (NOT identified) AS skipped_rows,
        count(*) FILTER (identified AND is_purchase) AS purchase_rows,
        count(*) FILTER (is_sale AND first_search <= hit_seq) AS attributed_rows
    FROM checked_files f
    LEFT JOIN parsed USING (file_id)
    LEFT JOIN (SELECT file_id, visitor, min(hit_seq) AS first_search FROM searches GROUP BY ALL)
        USING (file_id, visitor)
    WHERE accepted
    GROUP BY f.file_id
)
SELECT file_id, accepted,
    (SELECT count(*) FROM feed_records r WHERE r.file_id = f.file_id AND coalesce(record_text, '') = '')
        AS empty_records,
    (SELECT count(*) FROM feed_records r WHERE r.file_id = f.file_id AND record_text <> '') AS total_rows,
    counted.* EXCLUDE (file_id)
FROM checked_files f LEFT JOIN counted USING (file_id)
