-- Customers by days between first and second order.
with o as (select distinct on (id) id as order_id, customer, case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at from raw_orders),
num as (
  select *, row_number() over (partition by customer order by ordered_at asc nulls first, order_id) as k
  from o where customer is not null
),
g as (
  select customer, date_diff('day', cast(max(case when k = 1 then ordered_at end) as date),
                                   cast(max(case when k = 2 then ordered_at end) as date)) as d
  from num where customer in (select id from raw_customers) group by customer
),
b as (
  select case when d = 0 then '0' when d <= 7 then '1-7' when d <= 30 then '8-30' when d <= 90 then '31-90' else '91+' end as bucket,
    case when d = 0 then 0 when d <= 7 then 1 when d <= 30 then 2 when d <= 90 then 3 else 4 end as o, count(*) as n
  from g where d is not null group by 1, 2
)
select bucket, cast(n as bigint) as customers, n / sum(n) over () as share,
  sum(n) over (order by o) / sum(n) over () as cumulative_share
from b
