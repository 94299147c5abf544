-- Days between consecutive orders of each person, summarised per first-purchase month.
WITH person_orders AS (
    SELECT c.customer_unique_id AS person, CAST(o.order_purchase_timestamp AS DATE) AS d,
           o.order_purchase_timestamp AS ts, o.order_id
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
ordered AS (
    SELECT person,
           strftime(MIN(d) OVER (PARTITION BY person), '%Y-%m') AS cohort,
           COUNT(*) OVER (PARTITION BY person) AS total,
           date_diff('day', LAG(d) OVER (PARTITION BY person ORDER BY ts, order_id), d) AS gap
    FROM person_orders
),
sizes AS (
    SELECT cohort, COUNT(DISTINCT person) AS customers,
           COUNT(DISTINCT CASE WHEN total > 1 THEN person END) AS repeat_customers
    FROM ordered GROUP BY 1
),
stats AS (
    SELECT cohort, COUNT(gap) AS intervals, quantile_cont(gap, 0.5) AS median_days,
           ROUND(AVG(gap), 2) AS mean_days
    FROM ordered WHERE gap IS NOT NULL GROUP BY 1
)
SELECT s.cohort, s.customers, s.repeat_customers, COALESCE(t.intervals, 0) AS intervals,
       t.median_days, t.mean_days
FROM sizes s LEFT JOIN stats t ON t.cohort = s.cohort
ORDER BY 1
