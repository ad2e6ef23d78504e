-- One name, cost and flag per supply id, and no repeated links.
select id as supply_id, cast(count(*) as bigint) as link_rows, cast(count(distinct sku) as bigint) as distinct_skus,
  cast(count(distinct name) as bigint) as distinct_names, cast(count(distinct cost) as bigint) as distinct_costs,
  cast(count(distinct coalesce(cast(perishable as varchar), 'null')) as bigint) as distinct_perishable,
  count(distinct name) = 1 and count(distinct cost) = 1
    and count(distinct coalesce(cast(perishable as varchar), 'null')) = 1 and count(*) = count(distinct sku) as is_consistent
from raw_supplies group by id
