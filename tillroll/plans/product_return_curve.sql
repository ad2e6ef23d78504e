-- Per product and number of days: waits for the customer's next order that lasted so long, those
-- that ended then, and the share of buyers not yet back.
with o as (
  select distinct on (id) id as order_id, customer as customer_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
         then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders
),
waits as (
  select order_id, cast(ordered_at as date) as day,
    lead(cast(ordered_at as date)) over (partition by customer_id order by ordered_at, order_id) as next_day
  from o where customer_id is not null and ordered_at is not null
),
lines as (
  select distinct i.order_id, p.sku, p.name, p.type from raw_items i join raw_products p on p.sku = i.sku
),
lasted as (
  select sku, name, type, next_day is not null as came_back,
    date_diff('day', day, coalesce(next_day, (select cast(max(ordered_at) as date) from o))) as days
  from lines join waits using (order_id)
),
steps as (
  select a.sku, a.name, a.type, a.days, a.returned,
    (select count(*) from lasted b where b.sku = a.sku and b.days >= a.days) as at_risk
  from (select sku, name, type, days, count(*) as returned from lasted where came_back group by all) a
)
select sku, name as product_name, type as product_type, days, at_risk, returned,
  product(1 - returned / at_risk) over (partition by sku order by days) as not_returned_share
from steps
