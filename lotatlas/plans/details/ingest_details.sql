-- uses: details_after_runs
SELECT * EXCLUDE (mode) FROM details_after_runs WHERE mode = 'pending'
