-- Rows and declared columns per raw source.
select 'raw_customers' as source_name, cast(count(*) as bigint) as row_count, cast(2 as bigint) as column_count from raw_customers
union all select 'raw_orders', count(*), 7 from raw_orders
union all select 'raw_items', count(*), 3 from raw_items
union all select 'raw_products', count(*), 5 from raw_products
union all select 'raw_stores', count(*), 4 from raw_stores
union all select 'raw_supplies', count(*), 5 from raw_supplies
