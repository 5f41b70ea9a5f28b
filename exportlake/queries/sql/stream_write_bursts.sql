WITH flagged AS (
    SELECT *, epoch_us(write_time) - epoch_us(lag(write_time) OVER in_order) > 30 * 60e6 AS starts_burst
    FROM valid_writes
    WINDOW in_order AS (PARTITION BY item_id ORDER BY write_time, write_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY item_id ORDER BY write_time, write_id) AS burst
    FROM flagged
)
SELECT item_id, min(write_time) AS first_time, max(write_time) AS last_time, count(*) AS writes,
       last(op ORDER BY write_time, write_id) AS last_op
FROM numbered
GROUP BY item_id, burst
HAVING writes >= 2
