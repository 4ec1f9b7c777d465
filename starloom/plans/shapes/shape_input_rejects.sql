WITH fields (shape_id, turn, field, raw_value) AS (
    SELECT shape_id, 0, 'kind', kind FROM shapes
    UNION ALL
    SELECT shape_id, 1, 'a', a FROM shapes
    UNION ALL
    SELECT shape_id, 2, 'b', b FROM shapes WHERE kind IN ('rectangle', 'trapezoid')
    UNION ALL
    SELECT shape_id, 3, 'h', h FROM shapes WHERE kind IN ('triangle', 'trapezoid')
),
classified AS (
    SELECT
        *,
        CASE
            WHEN raw_value IS NULL THEN 'missing'
            WHEN field = 'kind'
                THEN if(raw_value IN ('square', 'rectangle', 'triangle', 'circle', 'trapezoid'), NULL, 'unknown_kind')
            WHEN NOT regexp_full_match(raw_value, '[ \t-\r]*[+-]?[0-9]+[ \t-\r]*') THEN 'not_integer'
            WHEN try_cast(raw_value AS BIGINT) IS NULL THEN 'out_of_range'
        END AS reason
    FROM fields
)
SELECT shape_id, field, raw_value, reason
FROM classified
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shape_id ORDER BY turn) = 1
