WITH $_calls
SELECT contact_id, min(contact_id) OVER alike AS first_contact_id, count(*) OVER alike AS group_size
FROM calls
WINDOW alike AS (PARTITION BY y, $_text_features, $_number_features)
QUALIFY contact_id > first_contact_id
