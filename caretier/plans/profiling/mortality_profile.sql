-- uses: dated_deaths
SELECT coalesce(year, 'all') AS death_year, count(*) AS deaths,
       count(DISTINCT person_id) AS distinct_members,
       count(*) / nullif((SELECT count(*) FROM person), 0) AS mortality,
       avg(age) AS mean_age, min(age) AS min_age, max(age) AS max_age
FROM (SELECT *, coalesce(strftime(day, '%Y'), 'unknown') AS year FROM dated_deaths)
GROUP BY ROLLUP (year)
