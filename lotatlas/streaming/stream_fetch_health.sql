-- uses: distinct_fetches
SELECT source, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start,
    count(*) AS responses,
    count(*) FILTER (has_failed) AS failed, count(*) FILTER (http_status = 429) AS throttled,
    avg(CAST(has_failed AS INTEGER)) AS failure_rate
FROM distinct_fetches, range(4) AS steps(back)
WHERE source <> 'crawl'
GROUP BY ALL
