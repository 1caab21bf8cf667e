-- Reviews with real text and a label that agrees with the polarity.
SELECT * FROM app_reviews
WHERE translated_review IS NOT NULL AND NOT regexp_full_match(translated_review, '\s*')
  AND sentiment IN ('Positive', 'Negative', 'Neutral')
  AND sentiment_polarity IS NOT NULL
  AND ((sentiment = 'Positive' AND sentiment_polarity > 0)
       OR (sentiment = 'Negative' AND sentiment_polarity < 0)
       OR (sentiment = 'Neutral' AND sentiment_polarity = 0))
