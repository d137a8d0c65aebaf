-- uses: feed_winners
SELECT * FROM lots ANTI JOIN feed_winners USING (id)
UNION ALL
SELECT * FROM feed_winners
