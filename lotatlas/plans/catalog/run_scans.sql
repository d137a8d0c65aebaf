-- uses: resolve_province_inputs, scan_ends
-- The scans that each run asks for, and whether any of them voids it.
SELECT asked.run_id, asked.province_id, input_position, stop_page,
    bool_or(unresolved OR coalesce(stop_reason, 'missing') IN ('missing', 'failed', 'invalid'))
        OVER (PARTITION BY asked.run_id) AS void
FROM (
    SELECT run_id, province_id, position AS input_position,
        province_id IS NULL AS unresolved FROM resolve_province_inputs
    UNION ALL SELECT run_id, NULL, 1, false FROM catalog_runs WHERE len(provinces) = 0
) AS asked
LEFT JOIN scan_ends AS scan ON scan.run_id = asked.run_id AND scan.province_id IS NOT DISTINCT FROM asked.province_id
