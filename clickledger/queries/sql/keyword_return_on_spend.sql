WITH latest AS (
    SELECT lower(trim(engine, $SPACE)) AS search_domain, lower(trim(keyword, $SPACE)) AS search_keyword, *
    FROM keyword_spend
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, spend_date
        ORDER BY reported_at DESC, cost_cents DESC NULLS LAST, ad_clicks DESC NULLS LAST,
            engine DESC NULLS LAST, keyword DESC NULLS LAST
    ) = 1
),
paid AS (
    SELECT search_domain, search_keyword, sum(ad_clicks) AS clicks, sum(cost_cents) AS cents
    FROM latest
    WHERE search_domain <> '' AND search_keyword <> ''
    GROUP BY ALL
),
earned AS (SELECT search_domain, search_keyword, sum(revenue) AS money FROM by_arrival GROUP BY ALL)
SELECT search_domain, search_keyword, coalesce(clicks, 0)::BIGINT AS ad_clicks, coalesce(cents, 0) / 100 AS cost,
    coalesce(money, 0)::DOUBLE AS revenue, CASE WHEN cost > 0 THEN revenue / cost END AS return_on_spend
FROM paid FULL JOIN earned USING (search_domain, search_keyword)
