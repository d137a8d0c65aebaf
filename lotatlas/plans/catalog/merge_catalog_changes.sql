-- uses: feed_winners
SELECT id, CASE WHEN old_price IS NULL THEN 'insert' WHEN changed_columns = ''
    THEN 'unchanged' ELSE 'update' END AS change,
    changed_columns, old_price, new_price, records
FROM (
    SELECT id, stored.reserve_price AS old_price, winner.reserve_price AS new_price, concat_ws(',',
        CASE WHEN winner.lot_id <> stored.lot_id THEN 'lot_id' END,
        CASE WHEN winner.title <> stored.title THEN 'title' END,
        CASE WHEN winner.reserve_price <> stored.reserve_price THEN 'reserve_price' END,
        CASE WHEN winner.deposit <> stored.deposit THEN 'deposit' END,
        CASE WHEN winner.deposit_deadline <> stored.deposit_deadline THEN 'deposit_deadline' END,
        CASE WHEN winner.location_name <> stored.location_name THEN 'location_name' END,
        CASE WHEN winner.office_id <> stored.office_id THEN 'office_id' END,
        CASE WHEN winner.office_name <> stored.office_name THEN 'office_name' END,
        CASE WHEN winner.starts_at <> stored.starts_at THEN 'starts_at' END,
        CASE WHEN winner.ends_at <> stored.ends_at THEN 'ends_at' END,
        CASE WHEN winner.status <> stored.status THEN 'status' END,
        CASE WHEN winner.bid_method <> stored.bid_method THEN 'bid_method' END,
        CASE WHEN winner.lot_version <> stored.lot_version THEN 'lot_version' END
    ) AS changed_columns
    FROM feed_winners AS winner LEFT JOIN (
        SELECT reserve_price, deposit, lot_version,
            coalesce(COLUMNS(* EXCLUDE (reserve_price, deposit, lot_version, ingested_at)), '')
        FROM lots
    ) AS stored USING (id)
) JOIN (SELECT id, count(*) AS records FROM feed_records GROUP BY id) USING (id)
