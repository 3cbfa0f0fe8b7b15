WITH first_values AS (
    SELECT hit_seq, name, lower(trim(arg_min(value, pos), $SPACE)) AS typed FROM params GROUP BY hit_seq, name
),
profile_searches AS (
    SELECT profile_id, hit_seq, visitor, hit_time, regexp_replace(authority, 'www\.', '') AS engine, typed,
        list_position(coalesce(search_params, ['q', 'p', 'query', 'search', 'qs', 'text', 'keyword']), name) AS priority
    FROM report_profiles, parsed JOIN first_values USING (hit_seq)
    WHERE identified AND NOT contains(authority, owned_domain) AND engine <> '' AND typed <> '' AND priority > 0
    QUALIFY row_number() OVER (PARTITION BY profile_id, hit_seq ORDER BY priority) = 1
),
credited AS (
    SELECT r.profile_id, s.engine, s.typed, p.revenue
    FROM report_profiles r
    JOIN parsed p ON list_contains(p.codes, nullif(coalesce(r.purchase_event, '1'), ''))
    JOIN profile_searches s ON s.profile_id = r.profile_id AND s.visitor = p.visitor
    WHERE p.revenue > 0
        AND CASE WHEN r.credit_mode = 'event_time' THEN s.hit_time < p.hit_time ELSE s.hit_seq <= p.hit_seq END
    QUALIFY row_number() OVER (
        PARTITION BY r.profile_id, p.hit_seq
        ORDER BY CASE WHEN r.credit_mode = 'event_time' THEN s.hit_time END DESC, s.hit_seq DESC
    ) = 1
)
SELECT profile_id, engine AS search_domain, typed AS search_keyword, count(*) AS sale_count,
    sum(revenue)::DOUBLE AS revenue
FROM credited
GROUP BY ALL
