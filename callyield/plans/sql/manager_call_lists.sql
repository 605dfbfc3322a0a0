WITH $_current_customers
SELECT manager_id,
    CAST(row_number() OVER (PARTITION BY manager_id ORDER BY probability DESC, customer_id) AS INTEGER) AS position,
    customer_id, prospect_id, probability, $_top_factors
FROM customers WHERE manager_id IS NOT NULL QUALIFY position <= 20
