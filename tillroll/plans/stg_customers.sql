-- Staged customers: renamed, nothing else.
select id as customer_id, name as customer_name from raw_customers
