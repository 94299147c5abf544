-- Reviews copied unchanged.
SELECT * FROM order_reviews
