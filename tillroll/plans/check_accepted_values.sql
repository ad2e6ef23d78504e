-- Catalogue values outside their accepted sets.
select 'raw_products' as table_name, 'type' as column_name, type as value, cast(count(*) as bigint) as rows
from raw_products where type is null or type not in ('beverage', 'jaffle') group by type
union all
select 'raw_supplies', 'perishable', cast(perishable as varchar), count(*)
from raw_supplies where perishable is null group by perishable
