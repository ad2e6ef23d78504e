-- Monthly retention by first-order-month cohort.
with o as (select distinct on (id) id, customer, cast(case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as date) as d from raw_orders),
m as (select distinct customer, cast(date_trunc('month', d) as date) as month from o where customer is not null and d is not null),
c as (select customer, min(month) as cohort from m group by customer),
sz as (select cohort, count(*) as size from c group by cohort)
select c.cohort as cohort_month, cast(date_diff('month', c.cohort, m.month) as int) as months_since_first,
  cast(any_value(sz.size) as bigint) as cohort_size, cast(count(*) as bigint) as active_customers,
  count(*) / any_value(sz.size) as retention
from m join c using (customer) join sz on sz.cohort = c.cohort
group by 1, 2
