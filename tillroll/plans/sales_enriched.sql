-- One row per sold unit; ratios rounded half-up to 9 places with integer arithmetic.
with o as (
  select distinct on (id) id as order_id, customer as customer_id, store_id,
    case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
         then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as ordered_at
  from raw_orders
),
i as (select distinct on (id) id as item_id, order_id, sku from raw_items),
s as (select id as store_id, name as store_name, cast(tax_rate as decimal(10,9)) as tax_rate,
             cast(round(tax_rate * 1000000000) as hugeint) as rate_n from raw_stores),
c as (select sku, sum(cost) as cost_cents from raw_supplies group by sku),
j as (
  select s.store_id, s.store_name, s.tax_rate, s.rate_n, o.order_id, o.customer_id, o.ordered_at,
    i.item_id, i.sku, p.name as product_name, p.type as product_type,
    cast(p.price as hugeint) as price_cents, cast(c.cost_cents as hugeint) as cost_cents
  from i join o on i.order_id = o.order_id
  join raw_products p on p.sku = i.sku
  join s on s.store_id = o.store_id
  left join c on c.sku = i.sku
)
select store_id, store_name, tax_rate, order_id, customer_id, ordered_at,
  cast(ordered_at as date) as order_date, item_id, sku, product_name, product_type,
  cast(price_cents / 100 as decimal(18,2)) as product_price,
  cast(cost_cents / 100 as decimal(18,2)) as total_supply_cost,
  cast((price_cents - cost_cents) / 100 as decimal(18,2)) as gross_profit,
  cast(case when price_cents <> 0 then
    sign(price_cents - cost_cents) * ((2000000000 * abs(price_cents - cost_cents) + price_cents) // (2 * price_cents))
    / 1000000000 end as decimal(20,9)) as gross_margin_percentage,
  cast(((2 * price_cents * (1000000000 + rate_n) + 100) // 200) / 1000000000 as decimal(20,9))
    as tax_adjusted_customer_price,
  cast(1 as bigint) as sold_unit_count
from j
