-- The distinct records of the feed with the amounts of their money texts.
SELECT DISTINCT *,
    coalesce(TRY_CAST(regexp_extract(reserve_text, '^[+-]?[0-9]+$') AS BIGINT), 0) AS reserve_price,
    coalesce(TRY_CAST(regexp_extract(deposit_text, '^[+-]?[0-9]+$') AS BIGINT), 0) AS deposit
FROM catalog_feed
