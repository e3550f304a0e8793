-- uses: missing_cells
SELECT table_name, row_count, count(*)::INT AS column_count,
       sum(missing_rows)::BIGINT AS missing_cells,
       100 * sum(missing_rows) / nullif(row_count * count(*), 0) AS pct_missing,
       count(*) FILTER (row_count > 0 AND missing_rows = row_count)::INT AS empty_columns
FROM missing_cells
GROUP BY table_name, row_count
