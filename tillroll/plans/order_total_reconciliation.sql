-- Orders whose subtotal differs from the list prices of their items.
with o as (select distinct on (id) id, store_id, subtotal from raw_orders),
i as (select distinct on (id) id, order_id, sku from raw_items),
a as (
  select i.order_id, count(*) as n, count(*) filter (where p.sku is null) as unknown, sum(p.price) as v
  from i left join raw_products p on p.sku = i.sku group by i.order_id
)
select o.id as order_id, o.store_id, cast(o.subtotal / 100 as decimal(18,2)) as order_subtotal,
  cast(coalesce(a.v, 0) / 100 as decimal(18,2)) as item_value,
  cast((o.subtotal - coalesce(a.v, 0)) / 100 as decimal(18,2)) as difference,
  cast(coalesce(a.n, 0) as bigint) as item_count, cast(coalesce(a.unknown, 0) as bigint) as unknown_sku_items
from o left join a on a.order_id = o.id
where o.subtotal is null or o.subtotal <> coalesce(a.v, 0)
