-- Review counts per label and mean polarity per app name.
SELECT app, COUNT(*) AS n_reviews,
       COUNT(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       COUNT(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       COUNT(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
       CAST(SUM(CAST(CAST(sentiment_polarity AS VARCHAR) AS DECIMAL(38, 10))) AS DOUBLE) / COUNT(sentiment_polarity) AS mean_polarity
FROM app_reviews GROUP BY app
