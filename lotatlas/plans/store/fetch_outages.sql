-- uses: distinct_fetches
SELECT source, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
    CAST(sum(total) AS BIGINT) AS fetches, CAST(sum(lost) AS BIGINT) AS failures
FROM (
    SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY source ORDER BY hour_start) AS run
    FROM (
        SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS total,
            count(*) FILTER (has_failed) AS lost
        FROM distinct_fetches GROUP BY ALL
    )
    WHERE lost > total / 2
)
GROUP BY source, run
