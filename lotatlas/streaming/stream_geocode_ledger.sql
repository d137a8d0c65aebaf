-- uses: decoded_answers
SELECT usage_month, coalesce(hits, 0) AS added, coalesce(ledger.used, 0) + added AS used,
    greatest(1000 - coalesce(ledger.used, 0) - added, 0) AS remaining
FROM geocode_ledger AS ledger FULL JOIN (
    SELECT strftime(fetched_at, '%Y-%m') AS usage_month,
        count(*) AS hits FROM decoded_answers WHERE outcome = 'hit' GROUP BY ALL
) USING (usage_month)
