WITH texts AS (
    SELECT athlete_id, tab, row_no, list_transform(cells, lambda c: coalesce(
        c.txt,
        if(c.num = floor(c.num), TRY_CAST(c.num AS HUGEINT)::VARCHAR,
            rtrim(TRY_CAST(c.num::VARCHAR AS DECIMAL(38, 22))::VARCHAR, '0')),
        regexp_replace(strftime(c.moment, '%Y-%m-%dT%H:%M:%S.%f'), '(T00:00:00)?\.000000$', ''),
        '')) AS texts
    FROM workbook_rows
    WHERE tab IN ('Laps', 'KM Splits', 'Mile Splits', 'Streams', 'Dailies', 'Goals Table') AND row_no >= 1
), positions AS (
    SELECT athlete_id, tab, unnest(texts) AS heading, generate_subscripts(texts, 1) AS i FROM texts WHERE row_no = 1
), lines AS (
    SELECT athlete_id, tab, row_no, list(ifnull(texts[i], '') ORDER BY i) AS cells
    FROM texts JOIN positions USING (athlete_id, tab)
    WHERE heading <> ''
    GROUP BY ALL
    HAVING max(texts[i]) <> ''
)
SELECT athlete_id, tab, (rank() OVER (PARTITION BY athlete_id, tab ORDER BY row_no) - 1)::INT AS line_no, cells
FROM lines
