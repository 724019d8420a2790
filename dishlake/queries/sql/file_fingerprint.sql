SELECT file_id,
       sha256(file_text) AS file_hash,
       strlen(file_text) AS byte_count,
       min(file_id) OVER (PARTITION BY file_text) AS first_file_id
FROM export_files
