-- Every day from the first to the last order date.
with d as (select min(cast(case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as date)) as lo, max(cast(case when regexp_full_match(ordered_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?') then try_cast(replace(ordered_at, 'T', ' ') as timestamp) end as date)) as hi from raw_orders),
days as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as date_day from d where lo is not null)
select date_day, cast(year(date_day) as int) as year, cast(month(date_day) as int) as month,
  cast(day(date_day) as int) as day_of_month, cast(isodow(date_day) as int) as day_of_week,
  cast(date_day - cast(isodow(date_day) - 1 as integer) as date) as week_start,
  cast(date_trunc('month', date_day) as date) as month_start, isodow(date_day) >= 6 as is_weekend
from days
