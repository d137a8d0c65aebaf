-- uses: search_lots
SELECT * FROM search_lots
