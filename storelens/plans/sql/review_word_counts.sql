-- Word occurrences and reviews containing each word, per sentiment label.
WITH words AS (
    SELECT review_id, sentiment, lower(unnest(regexp_extract_all(translated_review, '\p{L}+'))) AS word
    FROM app_reviews WHERE translated_review IS NOT NULL AND sentiment IS NOT NULL
)
SELECT sentiment, word, COUNT(*) AS n_occurrences, COUNT(DISTINCT review_id) AS n_reviews
FROM words WHERE length(word) > 0 GROUP BY sentiment, word
