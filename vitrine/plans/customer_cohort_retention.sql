-- Persons per first-purchase month and how many order in each later month.
WITH person_months AS (
    SELECT c.customer_unique_id AS person,
           year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
    FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
),
firsts AS (SELECT person, MIN(m) AS cohort_index FROM person_months GROUP BY 1),
active AS (
    SELECT f.cohort_index, pm.m - f.cohort_index AS months_since, COUNT(DISTINCT pm.person) AS active_customers
    FROM person_months pm JOIN firsts f ON f.person = pm.person
    GROUP BY 1, 2
)
SELECT strftime(make_date(CAST(cohort_index // 12 AS BIGINT), CAST(cohort_index % 12 + 1 AS BIGINT), 1), '%Y-%m') AS cohort,
       CAST(months_since AS INTEGER) AS months_since,
       active_customers,
       MAX(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_index) AS cohort_size
FROM active
ORDER BY 1, 2
