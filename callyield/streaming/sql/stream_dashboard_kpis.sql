SELECT count(*) AS contacts, count(*) FILTER (y = 'yes') AS yes_contacts, count(*) FILTER (y = 'no') AS no_contacts,
    100 * yes_contacts / nullif(count(*), 0) AS yes_pct, 100 - yes_pct AS no_pct,
    no_contacts / nullif(yes_contacts, 0) AS imbalance
FROM contacts
