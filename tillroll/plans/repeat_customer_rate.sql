-- One-time versus repeat ordering customers.
with o as (select distinct on (id) id, customer from raw_orders),
c as (select customer, count(*) as n from o where customer is not null group by customer)
select cast(count(*) as bigint) as customers, cast(count(*) filter (where n = 1) as bigint) as one_time_customers,
  cast(count(*) filter (where n >= 2) as bigint) as repeat_customers,
  cast(count(*) filter (where n >= 2) as double) / nullif(count(*), 0) as repeat_rate
from c
