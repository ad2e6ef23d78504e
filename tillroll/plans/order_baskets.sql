-- Distinct known products per existing order with units of each.
with o as (
  select distinct on (id) id as order_id, customer as customer_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
         then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders
),
i as (select distinct on (id) id as item_id, order_id, sku from raw_items)
select o.order_id, o.customer_id, o.ordered_at, p.sku, p.name as product_name,
  p.type as product_type, cast(count(*) as bigint) as units
from i join o on o.order_id = i.order_id join raw_products p on p.sku = i.sku
group by o.order_id, o.customer_id, o.ordered_at, p.sku, p.name, p.type
