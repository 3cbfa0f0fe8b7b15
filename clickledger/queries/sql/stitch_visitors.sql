WITH RECURSIVE visitors AS (
    SELECT visitor, ip, user_agent, min(hit_seq) AS first_seq,
        list_distinct(list(nullif(trim(login_id, $SPACE), ''))) AS accounts
    FROM parsed
    WHERE identified
    GROUP BY ALL
),
signed_in AS (SELECT visitor, unnest(accounts) AS account FROM visitors WHERE len(accounts) <= 10),
reach(visitor, other) AS (
    SELECT visitor, visitor FROM visitors
    UNION
    SELECT r.visitor, b.visitor FROM reach r JOIN signed_in a ON a.visitor = r.other JOIN signed_in b USING (account)
)
SELECT v.ip, v.user_agent, min(o.first_seq) AS person_id, count(*) AS person_visitors, len(v.accounts) AS logins
FROM visitors v JOIN reach r USING (visitor) JOIN visitors o ON o.visitor = r.other
GROUP BY ALL
