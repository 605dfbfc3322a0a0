WITH arrivals AS (
    SELECT *, loaded_at > contact_ts + INTERVAL 24 HOURS AS late FROM contacts
    WHERE contact_ts IS NOT NULL AND job IS NOT NULL
)
SELECT CAST(contact_ts AS DATE) AS contact_day, job, count(*) FILTER (NOT late) AS contacts,
    count(*) FILTER (NOT late AND y = 'yes') AS subscribed, 100 * subscribed / nullif(contacts, 0) AS rate_pct,
    count(*) FILTER (late) AS late_contacts
FROM arrivals GROUP BY 1, 2
