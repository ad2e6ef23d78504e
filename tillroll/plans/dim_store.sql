-- Stores with order activity (orders once per id, exact store match).
with o as (select distinct on (id) id, customer, store_id, case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at from raw_orders),
a as (
  select store_id, count(*) as n, count(distinct customer) as c, min(ordered_at) as lo, max(ordered_at) as hi
  from o group by store_id
)
select s.id as store_id, s.name as store_name,
  case when regexp_full_match(s.opened_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
       then try_cast(replace(s.opened_at, 'T', ' ') as timestamp) end as opened_at,
  cast(s.tax_rate as decimal(10,9)) as tax_rate, cast(coalesce(a.n, 0) as bigint) as order_count,
  cast(coalesce(a.c, 0) as bigint) as customer_count, a.lo as first_ordered_at, a.hi as last_ordered_at
from raw_stores s left join a on a.store_id = s.id
