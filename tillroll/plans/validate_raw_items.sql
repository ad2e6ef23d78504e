-- Items (once per id) that cannot be attributed to a known order or product.
with i as (select distinct on (id) * from raw_items),
r as (
  select id, order_id, sku,
    list_filter([
      case when sku is null then 'null_sku' end,
      case when order_id not in (select id from raw_orders where id is not null) then 'unknown_order' end,
      case when sku is not null and sku not in (select sku from raw_products where sku is not null) then 'unknown_sku' end
    ], lambda x: x is not null) as broken
  from i
)
select id as item_id, order_id, sku, array_to_string(broken, ',') as reasons from r where len(broken) > 0
