SELECT order_date,
       coalesce(sum(total) FILTER (source = 'log'), 0)::DECIMAL(31, 2) AS reported,
       coalesce(sum(total) FILTER (source = 'current'), 0)::DECIMAL(31, 2) AS actual,
       (reported - actual)::DECIMAL(31, 2) AS drift
FROM day_totals WHERE source != 'snapshot'
GROUP BY order_date
