-- Unweighted mean of the daily mean scores.
WITH daily_scores AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS "date",
           CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(r.review_score) AS HUGEINT) * 10000 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 10000.0 END AS avg_score
    FROM order_headers o JOIN order_reviews r ON r.order_id = o.order_id
    WHERE r.review_score IS NOT NULL
    GROUP BY 1
)
SELECT CASE WHEN (COUNT(*)) <> 0 THEN ((2 * CAST(SUM(CAST(round(avg_score * 10000) AS BIGINT)) AS HUGEINT) * 1 + CAST(COUNT(*) AS HUGEINT)) // (2 * CAST(COUNT(*) AS HUGEINT))) / 1.0 END / 10000.0 AS average_rating FROM daily_scores
