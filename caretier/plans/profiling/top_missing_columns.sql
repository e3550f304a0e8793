-- uses: missing_cells
SELECT table_name, column_name, missing_rows, 100 * missing_rows / row_count AS pct_missing,
       row_number() OVER (ORDER BY pct_missing DESC, table_name, column_name)::INT AS missing_rank
FROM missing_cells
WHERE 5 * missing_rows > row_count AND table_name NOT IN ('member_location', 'drug_era', 'death')
QUALIFY missing_rank <= 20
