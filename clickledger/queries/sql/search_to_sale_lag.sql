SELECT search_domain, len(lags) AS sale_count, lags[1] AS min_lag, lags[(len(lags) + 1) // 2] AS median_lag,
    lags[(9 * len(lags) + 9) // 10] AS p90_lag, lags[-1] AS max_lag
FROM (
    SELECT search_domain, list_sort(list(least(hit_time::HUGEINT - search_time, 9223372036854775807)::BIGINT)) AS lags
    FROM by_time
    GROUP BY search_domain
)
