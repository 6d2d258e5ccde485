SELECT attachment_id, tags, origin, digest FROM ({{sanitize_rich_types}})
