SELECT * EXCLUDE (customer_id, manager_id, contact_ts, loaded_at) FROM contacts ORDER BY contact_id LIMIT 5
