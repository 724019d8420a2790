SELECT job_id,
       (row_number() OVER (ORDER BY started_at DESC NULLS LAST, job_id DESC))::INT AS place,
       * EXCLUDE (job_id)
FROM ingestion_jobs
QUALIFY place <= 20
