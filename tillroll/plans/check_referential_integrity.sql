-- Orphan references per declared relation (exact match, null children skipped).
select 'raw_orders.customer -> raw_customers.id' as relation, cast(count(*) as bigint) as orphan_rows,
  cast(count(distinct customer) as bigint) as orphan_values, count(*) = 0 as passed
from raw_orders where customer is not null and customer not in (select id from raw_customers where id is not null)
union all
select 'raw_orders.store_id -> raw_stores.id', count(*), count(distinct store_id), count(*) = 0
from raw_orders where store_id is not null and store_id not in (select id from raw_stores where id is not null)
union all
select 'raw_items.order_id -> raw_orders.id', count(*), count(distinct order_id), count(*) = 0
from raw_items where order_id is not null and order_id not in (select id from raw_orders where id is not null)
union all
select 'raw_items.sku -> raw_products.sku', count(*), count(distinct sku), count(*) = 0
from raw_items where sku is not null and sku not in (select sku from raw_products where sku is not null)
union all
select 'raw_supplies.sku -> raw_products.sku', count(*), count(distinct sku), count(*) = 0
from raw_supplies where sku is not null and sku not in (select sku from raw_products where sku is not null)
