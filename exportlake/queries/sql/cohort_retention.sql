SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no,
       count(DISTINCT customer_id) AS customers,
       first_value(customers) OVER (PARTITION BY cohort_week ORDER BY week) AS cohort_size,
       customers / cohort_size AS retention
FROM (SELECT customer_id, date_trunc('week', order_date)::DATE AS week,
             min(week) OVER (PARTITION BY customer_id) AS cohort_week
      FROM shop_orders WHERE source = 'snapshot' AND customer_id IS NOT NULL)
GROUP BY cohort_week, week
