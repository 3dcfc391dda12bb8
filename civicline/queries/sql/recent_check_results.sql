SELECT test_name, status, failures, model_unique_id AS model, detected_at
FROM check_results
ORDER BY detected_at DESC, model NULLS LAST, test_name, result_id
LIMIT 50
