-- Every sold unit times each bill-of-materials row of its SKU.
with o as (select distinct on (id) id as order_id, store_id from raw_orders),
i as (select distinct on (id) id as item_id, order_id, sku from raw_items)
select o.store_id, s.name as store_name, o.order_id, i.item_id, i.sku, p.name as product_name,
  p.type as product_type, u.id as supply_id, u.name as supply_name, u.perishable as is_perishable,
  cast(u.cost / 100 as decimal(18,2)) as supply_cost, cast(1 as bigint) as estimated_supply_unit_count
from i join o on o.order_id = i.order_id join raw_products p on p.sku = i.sku
join raw_stores s on s.id = o.store_id join raw_supplies u on u.sku = i.sku
