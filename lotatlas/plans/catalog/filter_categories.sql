SELECT DISTINCT response_id, run_id, province_id, page
FROM catalog_responses AS response JOIN catalog_runs AS run USING (run_id)
WHERE list_has_all(response.categories, run.categories) AND list_has_all(run.categories, response.categories)
