-- uses: detail_run_summary
SELECT worklist, saved, failed, geocoded FROM detail_run_summary WHERE mode = 'pending'
