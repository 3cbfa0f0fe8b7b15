WITH usable AS (
    SELECT * FROM parsed WHERE identified AND floor(epoch(received_at)) - hit_time BETWEEN -3600 AND 86400
)
SELECT hit_seq, ip, user_agent, hit_time, revenue::DOUBLE AS cart_value
FROM usable c
WHERE '12' IN codes
    AND NOT EXISTS (
        SELECT 1 FROM usable p
        WHERE p.is_purchase AND p.visitor = c.visitor AND p.hit_time BETWEEN c.hit_time AND c.hit_time + 3600
    )
