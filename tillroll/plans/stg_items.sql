-- Staged items: renamed, nothing else.
select id as item_id, order_id, sku from raw_items
