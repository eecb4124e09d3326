SELECT table_name, COUNT(*) AS failures, COUNT(DISTINCT file_name) AS distinct_files,
       MIN("timestamp") AS first_failure, MAX("timestamp") AS last_failure
FROM etl_error_logs GROUP BY table_name
