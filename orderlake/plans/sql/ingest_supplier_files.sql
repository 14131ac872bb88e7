SELECT * EXCLUDE (failed_fields), 'run-1' AS pipeline_run_id
FROM judged_supplier_lines
WHERE failed_fields = '' AND source_file NOT IN (SELECT file_name FROM file_manifest)
