-- Staged bill of materials: renamed, cost in dollars.
select id as supply_id, name as supply_name, cast(perishable as boolean) as is_perishable, sku,
  cast(cost / 100 as decimal(18,2)) as supply_cost
from raw_supplies
