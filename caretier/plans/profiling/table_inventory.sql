-- uses: table_missingness
SELECT table_name, row_count, column_count,
       row_count / nullif((SELECT count(*) FROM person), 0) AS rows_per_person,
       least::BIGINT AS expected_min, most::BIGINT AS expected_max,
       row_number() OVER (ORDER BY row_count DESC, table_name)::INT AS size_rank
FROM table_missingness
LEFT JOIN (
    VALUES ('person', 90000, 110000),
           ('visit_occurrence', 4000000, 5500000),
           ('condition_occurrence', 12000000, 13500000)
) AS expected (table_name, least, most) USING (table_name)
