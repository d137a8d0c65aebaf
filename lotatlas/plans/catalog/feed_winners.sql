-- uses: normalize_lots
-- Per id, the record of the feed that arrived last, as a row of lots.
SELECT * EXCLUDE (record_id) FROM normalize_lots QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
