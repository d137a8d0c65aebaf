-- uses: upsert_lots
SELECT * FROM upsert_lots
