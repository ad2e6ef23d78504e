-- Global funnel per SKU pair; share rounded half-up to 4 places with integer arithmetic.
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
nb as (select n.*, b.sku from n join b on b.order_id = n.order_id),
t as (
  select a.customer_id, a.sku as prev_sku, c.sku as next_sku,
    date_diff('day', cast(a.ordered_at as date), cast(c.ordered_at as date)) as gap
  from nb a join nb c on c.customer_id = a.customer_id and c.k = a.k + 1
),
f as (
  select prev_sku, next_sku, count(*) as transition_count,
    count(distinct customer_id) as customer_count, avg(gap) as avg_gap
  from t group by prev_sku, next_sku
),
g as (select *, sum(transition_count) over (partition by prev_sku) as total from f)
select prev_sku as previous_product_sku, pa.name as previous_product_name,
  pa.type as previous_product_type, next_sku as next_product_sku, pc.name as next_product_name,
  pc.type as next_product_type, cast(transition_count as bigint) as transition_count,
  cast(customer_count as bigint) as customer_count,
  cast(avg_gap as double) as avg_days_between_orders,
  cast(((20000 * transition_count + total) // (2 * total)) / 10000 as double)
    as pct_of_previous_product_next_purchases
from g join raw_products pa on pa.sku = prev_sku join raw_products pc on pc.sku = next_sku
