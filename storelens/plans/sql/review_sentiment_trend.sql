-- Monthly share of positive reviews, for app names with 20 reviews or more.
WITH counted AS (
    SELECT app, strftime(posted_at, '%Y-%m') AS month, sentiment FROM app_reviews JOIN review_posts USING (review_id)
    WHERE sentiment IS NOT NULL AND posted_at IS NOT NULL
)
SELECT app, month, COUNT(*) AS n_reviews, COUNT(*) FILTER (sentiment = 'Positive') AS n_positive,
       COUNT(*) FILTER (sentiment = 'Positive') / COUNT(*) AS positive_share
FROM counted WHERE app IN (SELECT app FROM counted GROUP BY app HAVING COUNT(*) >= 20) GROUP BY app, month
