-- Per store and product: units, money sums, margin of sums, mean taxed price, rank.
with o as (select distinct on (id) id as order_id, store_id from raw_orders),
i as (select distinct on (id) id as item_id, order_id, sku from raw_items),
s as (select id as store_id, name as store_name, cast(tax_rate as decimal(10,9)) as tax_rate,
             cast(round(tax_rate * 1000000000) as hugeint) as rate_n from raw_stores),
c as (select sku, sum(cost) as cost_cents from raw_supplies group by sku),
j as (
  select s.store_id, s.store_name, s.tax_rate, i.sku, p.name as product_name, p.type as product_type,
    cast(p.price as hugeint) as price_cents, cast(c.cost_cents as hugeint) as cost_cents,
    ((2 * cast(p.price as hugeint) * (1000000000 + s.rate_n) + 100) // 200) as taxed_n
  from i join o on i.order_id = o.order_id
  join raw_products p on p.sku = i.sku
  join s on s.store_id = o.store_id
  left join c on c.sku = i.sku
),
a as (
  select store_id, any_value(store_name) as store_name, any_value(tax_rate) as tax_rate, sku,
    any_value(product_name) as product_name, any_value(product_type) as product_type,
    count(*) as units_sold, sum(price_cents) as revenue_c, sum(cost_cents) as cost_c,
    sum(price_cents - cost_cents) as profit_c, sum(taxed_n) as taxed_sum, count(taxed_n) as taxed_n_count
  from j group by store_id, sku
)
select store_id, store_name, tax_rate, sku, product_name, product_type,
  cast(units_sold as bigint) as units_sold,
  cast(revenue_c / 100 as decimal(18,2)) as revenue,
  cast(cost_c / 100 as decimal(18,2)) as total_supply_cost,
  cast(profit_c / 100 as decimal(18,2)) as gross_profit,
  cast(case when revenue_c <> 0 then
    sign(profit_c) * ((2000000000 * abs(profit_c) + revenue_c) // (2 * revenue_c)) / 1000000000
    end as decimal(20,9)) as gross_margin_percentage,
  cast(case when taxed_n_count > 0 then
    ((2 * taxed_sum + taxed_n_count) // (2 * taxed_n_count)) / 1000000000 end as decimal(20,9))
    as avg_tax_adjusted_customer_price,
  cast(rank() over (partition by store_id order by units_sold desc,
       profit_c desc nulls last, sku) as bigint) as product_popularity_rank
from a
