WITH lengths AS (
    SELECT
        shape_id,
        kind,
        try_cast(regexp_extract(COLUMNS('^[abh]$'), '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS BIGINT)::DOUBLE
    FROM shapes
),
areas AS (
    SELECT
        shape_id,
        kind,
        CASE kind
            WHEN 'square' THEN a * a
            WHEN 'rectangle' THEN a * b
            WHEN 'triangle' THEN a * h / 2
            WHEN 'circle' THEN 3.14::DOUBLE * a * a
            WHEN 'trapezoid' THEN h * (a + b) / 2
        END AS area
    FROM lengths
)
SELECT *, row_number() OVER (ORDER BY area, shape_id) AS position, round(kahan_sum(area) OVER (), 2) AS total_area
FROM areas
WHERE area IS NOT NULL
