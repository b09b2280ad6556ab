SELECT review_category, predicted_category, count(*) AS row_count
FROM predicted_satisfaction
WHERE is_test
GROUP BY ALL
