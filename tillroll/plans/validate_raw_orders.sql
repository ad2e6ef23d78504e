-- Orders (once per id) breaking a rule, with the broken rules sorted and joined.
with o as (select distinct on (id) * from raw_orders),
r as (
  select id,
    list_filter([
      case when (case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end) is null then 'bad_ordered_at' end,
      case when tax_paid is null then 'missing_tax' end,
      case when subtotal < 0 or tax_paid < 0 or order_total < 0 then 'negative_amount' end,
      case when tax_paid is not null and order_total <> subtotal + tax_paid then 'total_mismatch' end,
      case when store_id is null or store_id not in (select id from raw_stores where id is not null) then 'unknown_store' end
    ], lambda x: x is not null) as broken
  from o
)
select id as order_id, array_to_string(broken, ',') as reasons from r where len(broken) > 0
