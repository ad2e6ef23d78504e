-- Consecutive orders of a customer, as a numbered self-join, times basket x next basket.
with o as (
  select distinct on (id) id as order_id, customer as customer_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
         then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders
),
n as (
  select *, row_number() over (partition by customer_id
                               order by ordered_at asc nulls first, order_id) as k
  from o where customer_id is not null
),
b as (
  select distinct i.order_id, i.sku
  from (select distinct on (id) id, order_id, sku from raw_items) i
  join raw_products p on p.sku = i.sku
),
nb as (select n.*, b.sku from n join b on b.order_id = n.order_id)
select a.customer_id, a.order_id as previous_order_id, c.order_id as next_order_id,
  a.ordered_at as previous_ordered_at, c.ordered_at as next_ordered_at,
  cast(date_diff('day', cast(a.ordered_at as date), cast(c.ordered_at as date)) as bigint)
    as days_between_orders,
  a.sku as previous_product_sku, pa.name as previous_product_name, pa.type as previous_product_type,
  c.sku as next_product_sku, pc.name as next_product_name, pc.type as next_product_type
from nb a join nb c on c.customer_id = a.customer_id and c.k = a.k + 1
join raw_products pa on pa.sku = a.sku
join raw_products pc on pc.sku = c.sku
