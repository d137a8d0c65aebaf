-- uses: feed_records
SELECT record_id, reserve_text, deposit_text, reserve_price, deposit FROM feed_records
