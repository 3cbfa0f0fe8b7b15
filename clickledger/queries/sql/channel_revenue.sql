WITH channels AS (
    SELECT *,
        CASE
            WHEN bool_or(is_search) OVER so_far THEN 'search'
            WHEN bool_or(NOT internal) OVER so_far THEN 'referral'
            ELSE 'direct'
        END AS channel
    FROM parsed
    WINDOW so_far AS (PARTITION BY visitor ORDER BY hit_seq)
)
SELECT day, channel, count(*) AS sale_count, sum(sale_revenue)::DOUBLE AS revenue,
    sum(sale_revenue) / sum(sum(sale_revenue)) OVER (PARTITION BY day) AS revenue_share
FROM channels
WHERE is_sale
GROUP BY day, channel
