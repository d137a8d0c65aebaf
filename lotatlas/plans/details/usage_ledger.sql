-- uses: detail_turns
SELECT usage_month, CAST(sum(used) AS BIGINT) AS used
FROM (FROM geocode_ledger UNION ALL SELECT '2026-06', 1 FROM detail_turns WHERE mode = 'pending' AND geocoded)
GROUP BY usage_month
