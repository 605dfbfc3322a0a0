WITH $_current_customers
SELECT CAST(row_number() OVER (ORDER BY probability DESC, customer_id) AS INTEGER) AS position, customer_id,
    prospect_id, manager_id, probability, $_top_factors
FROM customers QUALIFY position <= 20
