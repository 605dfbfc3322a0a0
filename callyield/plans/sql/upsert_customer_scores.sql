WITH $_current_customers
SELECT customer_id, prospect_id, manager_id, listed_at, $_decision FROM customers
