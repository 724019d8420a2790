SELECT file_id, requested_integration, integration_id IS NOT NULL AS is_found,
       integration_id, platform_id
FROM export_files
LEFT JOIN integrations ON integration_name = requested_integration AND is_active
WHERE requested_integration <> ''
