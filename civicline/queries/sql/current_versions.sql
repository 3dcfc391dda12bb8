-- uses: cleaned_deliveries
SELECT DISTINCT ON (unique_key) *
FROM cleaned_deliveries
WHERE unique_key IS NOT NULL
ORDER BY updated_date DESC NULLS LAST, delivery_id DESC
