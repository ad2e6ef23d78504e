-- Per product in customers' first baskets: how many of these customers ordered again.
with o as (
  select distinct on (id) id as order_id, customer as customer_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders where customer is not null
),
numbered as (
  select *, row_number() over (partition by customer_id order by ordered_at asc nulls first, order_id) as n,
    count(*) over (partition by customer_id) as orders
  from o
),
first_baskets as (
  select distinct f.customer_id, f.orders > 1 as repeated, p.sku, p.name, p.type
  from numbered f join raw_items i on i.order_id = f.order_id join raw_products p on p.sku = i.sku
  where f.n = 1
),
overall as (
  select count(distinct customer_id) filter (repeated) / count(distinct customer_id) as rate from first_baskets
)
select sku, name as product_name, type as product_type, count(*) as customers,
  count(*) filter (repeated) as repeat_customers,
  count(*) filter (repeated) / count(*) as repeat_rate,
  count(*) filter (repeated) / count(*) / nullif(any_value(rate), 0) as lift
from first_baskets, overall group by sku, name, type
