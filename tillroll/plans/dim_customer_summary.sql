-- Customer grain: orders, first and last order, repeat flag, days to second order, spend.
with o as (select distinct on (id) id as order_id, customer as customer_id, case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at, order_total from raw_orders),
num as (
  select *, row_number() over (partition by customer_id order by ordered_at asc nulls first, order_id) as k
  from o where customer_id is not null
),
a as (
  select customer_id, count(*) as n, min(ordered_at) as lo, max(ordered_at) as hi, sum(order_total) as spend,
    date_diff('day', cast(max(case when k = 1 then ordered_at end) as date),
                     cast(max(case when k = 2 then ordered_at end) as date)) as d2
  from num group by customer_id
)
select c.id as customer_id, c.name as customer_name, cast(coalesce(a.n, 0) as bigint) as order_count,
  a.lo as first_ordered_at, a.hi as last_ordered_at, coalesce(a.n, 0) >= 2 as is_repeat_customer,
  cast(a.d2 as bigint) as days_to_second_order, cast(coalesce(a.spend, 0) / 100 as decimal(18,2)) as total_spend
from raw_customers c left join a on a.customer_id = c.id
