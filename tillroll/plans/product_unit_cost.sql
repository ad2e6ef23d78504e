-- Summed supply cost per SKU, repeated links counted twice.
select sku, cast(sum(cost) / 100 as decimal(18,2)) as total_supply_cost
from raw_supplies group by sku
