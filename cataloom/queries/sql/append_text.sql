SELECT site_id, base_url || '/generation' AS url FROM api_sites
