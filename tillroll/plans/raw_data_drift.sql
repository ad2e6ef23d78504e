-- Each month's values of the raw orders' and items' columns against the month before.
with o as (
  select distinct on (id) *,
    date_trunc('month', cast(case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
      then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as date)) as month
  from raw_orders
),
v as (
  select month, 'raw_orders' as table_name, 'customer' as column_name, customer as t, null::bigint as a from o
  union all select month, 'raw_orders', 'store_id', store_id, null from o
  union all select month, 'raw_orders', 'subtotal', null, subtotal from o
  union all select month, 'raw_orders', 'tax_paid', null, tax_paid from o
  union all select month, 'raw_orders', 'order_total', null, order_total from o
  union all select month, 'raw_items', 'sku', sku, null
    from (select distinct on (id) * from raw_items) i join o on o.id = i.order_id
),
rows_of as (
  select month, table_name, column_name, count(*) as n, count(coalesce(t, a::varchar)) as known
  from v where month is not null group by all
),
firsts as (
  select table_name, column_name, month, count(*) as new_values
  from (select table_name, column_name, t, a, min(month) as month from v
        where month is not null and coalesce(t, a::varchar) is not null group by all)
  group by all
),
pairs as (
  select m.*, p.n as p_n, p.known as p_known, p.month as p_month
  from rows_of m join rows_of p on p.table_name = m.table_name and p.column_name = m.column_name
    and p.month + interval 1 month = m.month
),
shares as (
  select p.month, p.table_name, p.column_name, v.t, v.a,
    count(*) filter (where v.month = p.month) / nullif(p.known, 0)
      - count(*) filter (where v.month = p.p_month) / nullif(p.p_known, 0) as d
  from pairs p join v on v.table_name = p.table_name and v.column_name = p.column_name
    and v.month in (p.month, p.p_month) and coalesce(v.t, v.a::varchar) is not null
  group by p.month, p.table_name, p.column_name, v.t, v.a, p.known, p.p_known
),
steps as (
  select *, sum(d) over (partition by month, table_name, column_name order by a) as up_to from shares
),
distances as (
  select month, table_name, column_name,
    case when count(a) > 0 then max(abs(up_to)) else sum(abs(d)) / 2 end as distance
  from steps group by all
)
select cast(month as date) as month, table_name, column_name, n as row_count, (n - known) / n as null_share,
  (p_n - p_known) / p_n as previous_null_share, coalesce(new_values, 0) as new_values, distance
from pairs left join firsts using (month, table_name, column_name)
  left join distances using (month, table_name, column_name)
