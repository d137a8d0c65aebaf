-- uses: decoded_answers
SELECT strftime(fetched_at, '%Y-%m') AS usage_month, count(*) AS hits, count(*) FILTER (number > 1) AS repeats,
    repeats / hits AS repeat_share
FROM (
    SELECT fetched_at, row_number() OVER (PARTITION BY address ORDER BY fetched_at) AS number
    FROM decoded_answers WHERE outcome = 'hit'
)
GROUP BY usage_month
