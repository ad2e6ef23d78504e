-- Orders with names, amounts, item counts and sequence number.
with o as (
  select distinct on (id) id as order_id, customer as customer_id, store_id, case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at,
    subtotal, tax_paid, order_total
  from raw_orders
),
i as (select distinct on (id) id, order_id, sku from raw_items),
st as (
  select i.order_id, count(*) as n, sum(p.price) as v
  from i left join raw_products p on p.sku = i.sku group by i.order_id
),
num as (
  select order_id, row_number() over (partition by customer_id order by ordered_at asc nulls first, order_id) as k
  from o where customer_id is not null
)
select o.order_id, o.customer_id, c.name as customer_name, o.store_id, s.name as store_name, o.ordered_at,
  cast(o.ordered_at as date) as order_date, cast(o.subtotal / 100 as decimal(18,2)) as order_subtotal,
  cast(o.tax_paid / 100 as decimal(18,2)) as order_tax_paid, cast(o.order_total / 100 as decimal(18,2)) as order_total,
  cast(coalesce(st.n, 0) as bigint) as item_count, cast(coalesce(st.v, 0) / 100 as decimal(18,2)) as item_value,
  cast(num.k as bigint) as customer_order_number, num.k = 1 as is_first_order
from o left join st on st.order_id = o.order_id left join num on num.order_id = o.order_id
left join raw_customers c on c.id = o.customer_id left join raw_stores s on s.id = o.store_id
