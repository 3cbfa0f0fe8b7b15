SELECT day,
    CASE
        WHEN NOT identified THEN 'missing_identity'
        WHEN coalesce(priced, 0) = 0 THEN 'no_amount'
        WHEN p.revenue <= 0 THEN 'not_positive'
        WHEN search_seq IS NULL THEN 'no_search'
        ELSE 'credited'
    END AS outcome,
    count(*) AS purchases,
    sum(p.revenue)::DOUBLE AS revenue,
    coalesce(sum(listed), 0)::BIGINT AS item_count,
    coalesce(sum(listed - priced), 0)::BIGINT AS bad_items
FROM parsed p
LEFT JOIN (SELECT hit_seq, count(*) AS listed, count(amount) AS priced FROM items GROUP BY hit_seq) USING (hit_seq)
LEFT JOIN (SELECT hit_seq, search_seq FROM by_arrival) USING (hit_seq)
WHERE is_purchase
GROUP BY ALL
