SELECT integration_id,
       (row_number() OVER (ORDER BY platform_name, integration_name))::INT AS place,
       platform_name, integration_name,
       len(json_keys(field_mapping))::INT AS header_count,
       coalesce(array_to_string(target_tables, ','), '') AS target_tables
FROM integrations
JOIN platforms USING (platform_id)
WHERE is_active
