WITH jobs AS (
    SELECT *,
           (job_status = 'completed') IS TRUE AS is_completed,
           job_id = max(job_id) OVER (PARTITION BY integration_id, file_path) AS is_last,
           EXISTS (SELECT 1 FROM data_source_files WHERE job_id = j.job_id) AS is_recorded
    FROM ingestion_jobs j
)
SELECT integration_id, integration_name,
       count(job_id) AS job_count,
       count(*) FILTER (is_completed) AS completed_jobs,
       count(*) FILTER (job_status = 'failed') AS failed_jobs,
       count(*) FILTER (job_status = 'pending') AS pending_jobs,
       count(*) FILTER (is_completed AND NOT is_recorded) AS unrecorded_jobs,
       count(*) FILTER (is_last AND NOT is_completed) AS open_paths,
       coalesce(sum(error_rows) FILTER (is_completed), 0)
           / nullif(sum(total_rows) FILTER (is_completed), 0) AS skip_share
FROM integrations
LEFT JOIN jobs USING (integration_id)
GROUP BY ALL
