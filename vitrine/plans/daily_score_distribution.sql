-- Share of each score among a purchase day's reviews.
WITH votes AS (
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS "date", r.review_score AS score, COUNT(*) AS votes
    FROM order_headers o JOIN order_reviews r ON r.order_id = o.order_id
    WHERE r.review_score IS NOT NULL
    GROUP BY 1, 2
),
totals AS (SELECT *, SUM(votes) OVER (PARTITION BY "date") AS votes_day_total FROM votes)
SELECT "date", score, votes, CAST(votes_day_total AS BIGINT) AS votes_day_total,
       CASE WHEN (votes_day_total) <> 0 THEN ((2 * CAST(votes AS HUGEINT) * 10000 + CAST(votes_day_total AS HUGEINT)) // (2 * CAST(votes_day_total AS HUGEINT))) / 10000.0 END AS score_proportion
FROM totals ORDER BY "date", score
