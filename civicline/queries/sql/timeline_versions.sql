-- uses: cleaned_deliveries
SELECT DISTINCT ON (unique_key, updated_date) *
FROM cleaned_deliveries
WHERE unique_key IS NOT NULL AND updated_date IS NOT NULL
ORDER BY delivery_id DESC
