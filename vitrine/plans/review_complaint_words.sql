-- Words of reviews, with the share of low scores among the reviews that use them.
WITH texts AS (
    SELECT review_id, order_id, review_score <= 2 AS low, unnest([review_comment_title, review_comment_message]) AS text
    FROM order_reviews WHERE review_score IS NOT NULL
), words AS (
    SELECT review_id, order_id, low, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM texts
), used AS (
    SELECT word, review_id, order_id, max(low) AS low FROM words GROUP BY ALL
)
SELECT word, count(*) AS reviews, count_if(low) AS low_reviews, round(count_if(low) / count(*), 4) AS low_share
FROM used GROUP BY word
