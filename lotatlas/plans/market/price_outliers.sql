WITH centred AS (
    SELECT lot_id, coalesce(office_id, '') AS office, reserve_price, ln(reserve_price) AS x,
        median(x) OVER (PARTITION BY office) AS m, count(*) OVER (PARTITION BY office) AS n
    FROM lots WHERE reserve_price > 0
)
SELECT lot_id, office AS office_id, reserve_price, exp(m) AS typical_price,
    CASE WHEN n >= 5 THEN 0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY office), 0) END AS score,
    coalesce(abs(score) > 3.5, false) AS outlier
FROM centred
