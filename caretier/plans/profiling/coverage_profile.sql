-- uses: dated_periods
WITH spans AS (SELECT *, last_day - first_day AS days FROM dated_periods),
members AS (SELECT sum(days) / 30.4375 AS months FROM spans GROUP BY person_id)
SELECT unnest(['periods', 'members', 'secondary_periods', 'mean_span_days', 'median_span_days',
               'min_span_days', 'max_span_days']) AS metric,
       unnest([count(*), count(DISTINCT person_id), count(*) - count(DISTINCT person_id),
               avg(days), median(days), min(days), max(days)]) AS metric_value
FROM spans
UNION ALL
SELECT unnest(['mean_months', 'median_months']), unnest([avg(months), median(months)]) FROM members
UNION ALL
SELECT strftime(first_day, 'start_year_%Y'), count(*) FROM spans GROUP BY ALL
UNION ALL
SELECT strftime(last_day, 'end_year_%Y'), count(*) FROM spans GROUP BY ALL
