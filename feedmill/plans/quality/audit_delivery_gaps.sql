-- Each delivery's runs of missing and of repeated line numbers.
WITH arrivals AS (
    SELECT
        delivery_id,
        line_number,
        count(*) AS copies,
        lag(line_number, 1, 0) OVER (PARTITION BY delivery_id ORDER BY line_number) AS previous
    FROM feed_lines
    WHERE line_number >= 1
    GROUP BY delivery_id, line_number
), repeats AS (
    SELECT *, line_number - row_number() OVER (PARTITION BY delivery_id ORDER BY line_number) AS run
    FROM arrivals
    WHERE copies > 1
)
SELECT
    delivery_id, previous + 1 AS first_line, line_number - 1 AS last_line, 'missing' AS finding, 0::BIGINT AS row_count
FROM arrivals
WHERE line_number - previous > 1
UNION ALL
SELECT delivery_id, min(line_number), max(line_number), 'repeated', sum(copies)::BIGINT
FROM repeats
GROUP BY delivery_id, run
