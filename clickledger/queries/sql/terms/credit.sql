-- From the log to its parameters, items, searches, sales and their credit.
all_urls AS NOT MATERIALIZED (
    SELECT hit_seq, is_page, regexp_replace(trim(stored, $SPACE), '[\t\r\n]', '', 'g') AS url,
        lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1)) AS host,
        contains(host, '[') <> contains(host, ']') AS malformed,
        CASE WHEN NOT malformed THEN nullif(host, '') END AS authority
    FROM (SELECT hit_seq, false AS is_page, referrer AS stored FROM log UNION ALL SELECT hit_seq, true, page_url FROM log)
),
urls AS (FROM all_urls WHERE NOT is_page),
url_pieces AS NOT MATERIALIZED (
    SELECT hit_seq, is_page, authority, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
    FROM (
        SELECT *,
            [piece FOR piece IN string_split(regexp_extract(split_part(url, '#', 1), '(?s)\?(.*)', 1), '&')
                IF regexp_matches(piece, '(?s)=.')] AS pieces
        FROM all_urls
        WHERE NOT malformed
    )
),
all_params AS NOT MATERIALIZED (
    SELECT hit_seq, is_page, pos, authority, decoded[1] AS name, decoded[2] AS value
    FROM (
        -- Each UTF-8 sequence is decoded alone, because url_decode rejects a text with any invalid byte.
        SELECT *,
            [coalesce(array_to_string([
                CASE WHEN token LIKE '%\%_%' ESCAPE '\' THEN coalesce(try(url_decode(token)), chr(65533)) ELSE token END
                FOR token IN regexp_extract_all(
                    replace(side, '+', ' '),
                    '(?i)%(?:c[2-9a-f]|d[0-9a-f])%[89ab][0-9a-f]|%e[0-9a-f](?:%[89ab][0-9a-f]){1,2}'
                        || '|%f[0-4](?:%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|%|[^%]+'
                )
            ], ''), '') FOR side IN [split_part(piece, '=', 1), piece[instr(piece, '=') + 1:]]] AS decoded
        FROM url_pieces
    )
),
params AS (SELECT * EXCLUDE (is_page) FROM all_params WHERE NOT is_page),
page_params AS (FROM all_params WHERE is_page),
typed_keywords AS (
    SELECT hit_seq, arg_min(keyword, priority) AS keyword
    FROM (
        SELECT hit_seq, list_position(['q', 'p', 'query', 'search', 'qs', 'text', 'keyword'], name) AS priority,
            lower(trim(arg_min(value, pos), $SPACE)) AS keyword
        FROM params
        GROUP BY hit_seq, name
    )
    WHERE priority > 0 AND keyword <> ''
    GROUP BY hit_seq
),
items AS (
    SELECT hit_seq, pos, nullif(fields[1], '') AS category, nullif(fields[2], '') AS product,
        CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN try_cast(fields[3] AS BIGINT) END AS quantity,
        CASE WHEN regexp_full_match(fields[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(fields[4] AS DECIMAL(24, 6)) END AS amount
    FROM (
        SELECT hit_seq, pos, [trim(field, $SPACE) FOR field IN string_split(item, ';')] AS fields
        FROM (
            SELECT hit_seq, unnest(string_split(product_list, ',')) AS item,
                generate_subscripts(string_split(product_list, ','), 1) AS pos
            FROM log
        )
        WHERE trim(item, $SPACE) <> ''
    )
),
parsed AS (
    SELECT l.* REPLACE (coalesce(trim(l.ip, $SPACE), '') AS ip, coalesce(trim(l.user_agent, $SPACE), '') AS user_agent),
        coalesce(trim(l.ip, $SPACE) <> '' AND trim(l.user_agent, $SPACE) <> '', false) AS identified,
        dense_rank() OVER (ORDER BY trim(l.ip, $SPACE), trim(l.user_agent, $SPACE)) AS visitor,
        try_cast(regexp_extract(trim(hit_time_gmt, $SPACE), '^[+-]?[0-9]+$') AS BIGINT) AS hit_time,
        CASE WHEN regexp_full_match(trim(date_time, $SPACE), '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime(trim(date_time, $SPACE), '%Y-%m-%d %H:%M:%S')::DATE END AS day,
        authority,
        contains(authority, 'shop.example') AS internal,
        keyword,
        coalesce(NOT internal AND regexp_replace(authority, 'www\.', '') <> '' AND keyword <> '', false) AS has_touch,
        CASE WHEN has_touch THEN regexp_replace(authority, 'www\.', '') END AS search_domain,
        CASE WHEN has_touch THEN keyword END AS search_keyword,
        [trim(code, $SPACE) FOR code IN string_split(coalesce(event_list, ''), ',')] AS codes,
        list_contains(codes, '1') AS is_purchase,
        coalesce(total, 0) AS revenue,
        identified AND has_touch AS is_search,
        identified AND is_purchase AND revenue > 0 AS is_sale,
        CASE WHEN is_sale THEN revenue ELSE 0 END AS sale_revenue
    FROM log l
    JOIN urls USING (hit_seq)
    LEFT JOIN typed_keywords USING (hit_seq)
    LEFT JOIN (SELECT hit_seq, sum(amount) AS total FROM items GROUP BY hit_seq) USING (hit_seq)
),
searches AS (SELECT * FROM parsed WHERE is_search),
sales AS (SELECT * EXCLUDE (search_domain, search_keyword) FROM parsed WHERE is_sale),
by_arrival AS (
    SELECT p.*, search_seq, s.search_domain, s.search_keyword
    FROM sales p
    JOIN (
        SELECT p.hit_seq, max(s.hit_seq) AS search_seq
        FROM sales p JOIN searches s ON s.visitor = p.visitor AND s.hit_seq <= p.hit_seq
        GROUP BY p.hit_seq
    ) USING (hit_seq)
    JOIN searches s ON s.hit_seq = search_seq
),
priors AS (
    SELECT p.hit_seq, p.visitor, p.hit_time, p.revenue, s.hit_seq AS search_seq, s.hit_time AS search_time,
        s.search_domain, s.search_keyword,
        row_number() OVER (PARTITION BY p.hit_seq ORDER BY s.hit_time, s.hit_seq) AS place,
        count(*) OVER (PARTITION BY p.hit_seq) AS n
    FROM sales p JOIN searches s ON s.visitor = p.visitor AND s.hit_time < p.hit_time
),
by_time AS (SELECT * FROM priors WHERE place = n),
journeys AS (
    SELECT * FROM priors QUALIFY row_number() OVER (PARTITION BY search_seq ORDER BY hit_time, hit_seq) = 1
),
visit_hits AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor ORDER BY hit_time, hit_seq)::BIGINT AS visit_no
    FROM (
        SELECT *, row_number() OVER in_time AS step,
            coalesce(hit_time::HUGEINT - lag(hit_time) OVER in_time > 1800, true) AS opens
        FROM parsed
        WHERE identified AND hit_time IS NOT NULL
        WINDOW in_time AS (PARTITION BY visitor ORDER BY hit_time, hit_seq)
    )
)
