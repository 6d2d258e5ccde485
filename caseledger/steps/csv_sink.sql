SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM ({{sanitize_rich_types}})
