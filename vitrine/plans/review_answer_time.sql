-- Reviews, answered reviews, median answer days and share answered within two days per creation month.
WITH reviews AS (
    SELECT order_id, review_id, MIN(review_creation_date) AS created, MIN(review_answer_timestamp) AS answered_at
    FROM order_reviews
    GROUP BY 1, 2
),
timed AS (
    SELECT created, answered_at,
           date_diff('day', CAST(created AS DATE), CAST(answered_at AS DATE)) AS answer_days
    FROM reviews
)
SELECT strftime(created, '%Y-%m') AS "month", COUNT(*) AS reviews, COUNT(answered_at) AS answered,
       quantile_cont(answer_days, 0.5) AS median_answer_days,
       ((2 * COUNT(*) FILTER (WHERE answer_days <= 2) * 10000 + COUNT(*)) // (2 * COUNT(*))) / 10000.0
           AS share_within_two_days
FROM timed
GROUP BY 1
ORDER BY 1 NULLS FIRST
