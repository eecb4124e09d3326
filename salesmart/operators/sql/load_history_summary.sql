SELECT job_name, COALESCE(status, 'unfinished') AS outcome, COUNT(*) AS runs,
       CAST(SUM(record_count) AS BIGINT) AS records,
       AVG((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS avg_seconds,
       MAX(start_time) AS last_start
FROM etl_job_logs GROUP BY 1, 2
