-- Staged stores: opening time parsed as UTC wall clock, tax rate as an exact decimal.
select id as store_id, name as store_name,
  case when regexp_full_match(opened_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?')
       then try_cast(replace(opened_at, 'T', ' ') as timestamp) end as opened_at,
  cast(tax_rate as decimal(10,9)) as tax_rate
from raw_stores
