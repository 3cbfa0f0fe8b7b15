SELECT search_domain, search_keyword, category, product, count(*) AS item_count,
    count(DISTINCT hit_seq) AS sale_count, sum(amount)::DOUBLE AS revenue
FROM by_arrival JOIN items USING (hit_seq)
WHERE amount IS NOT NULL
GROUP BY ALL
