-- Staged products: renamed, price in dollars.
select sku, name as product_name, type as product_type, description as product_description,
  cast(price / 100 as decimal(18,2)) as product_price
from raw_products
