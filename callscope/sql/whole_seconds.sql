-- Offsets truncated toward zero; NULL where no 32-bit whole second exists.
WITH t AS (
    SELECT id, COALESCE("start", 0.0) AS s, COALESCE("end", 0.0) AS e FROM segments
),
w AS (
    SELECT id,
           CASE WHEN isfinite(s) AND trunc(s) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(s) AS INTEGER) END AS start_time,
           CASE WHEN isfinite(e) AND trunc(e) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(e) AS INTEGER) END AS end_time
    FROM t
)
SELECT id, start_time, end_time, start_time IS NOT NULL AND end_time IS NOT NULL AS convertible
FROM w
