-- uses: stage_reviews
SELECT sku, count(*) AS reviews,
       coalesce(string_agg(review_text, ' ' ORDER BY created_at DESC NULLS LAST, review_id), '') AS all_text
FROM stage_reviews WHERE sku IS NOT NULL GROUP BY sku HAVING reviews >= 8
