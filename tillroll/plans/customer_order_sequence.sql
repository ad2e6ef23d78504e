-- Orders once per id, numbered per customer by time (nulls first) then order id.
with o as (
  select distinct on (id) id as order_id, customer as customer_id, store_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
         then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders
)
select order_id, customer_id, ordered_at, store_id,
  cast(case when customer_id is not null then row_number() over (
    partition by customer_id order by ordered_at asc nulls first, order_id) end as bigint)
    as customer_order_number
from o
