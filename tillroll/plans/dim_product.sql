-- Products with unit cost, unit profit, supply count and perishable dependence.
with l as (
  select sku, sum(cost) as cost_c, count(distinct id) as n, bool_or(coalesce(perishable, false)) as per
  from raw_supplies group by sku
)
select p.sku, p.name as product_name, p.type as product_type, p.description as product_description,
  cast(p.price / 100 as decimal(18,2)) as product_price,
  cast(l.cost_c / 100 as decimal(18,2)) as total_supply_cost,
  cast((p.price - l.cost_c) / 100 as decimal(18,2)) as unit_gross_profit,
  cast(coalesce(l.n, 0) as bigint) as supply_count, coalesce(l.per, false) as has_perishable_supply
from raw_products p left join l on l.sku = p.sku
