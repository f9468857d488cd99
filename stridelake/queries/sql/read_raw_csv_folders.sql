SELECT table_name, column_name,
    count(*) AS row_count,
    count(nullif(cell, '')) AS filled_cells,
    count(*) FILTER (cell LIKE '#%') AS error_cells,
    coalesce(sum(length(replace(cell, chr(13) || chr(10), chr(10)))), 0)::BIGINT AS total_chars
FROM text_cells
GROUP BY ALL
