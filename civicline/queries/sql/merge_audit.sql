WITH pending AS (
    SELECT DISTINCT ON (unique_key) * EXCLUDE (delivery_id, load_id, received_at)
    FROM request_feed
    WHERE unique_key IS NOT NULL AND received_at >= '2025-07-02'
    ORDER BY updated_date DESC NULLS LAST, delivery_id DESC
), stored AS (
    SELECT DISTINCT ON (unique_key) * EXCLUDE (row_id, load_id)
    FROM requests
    ORDER BY updated_date DESC NULLS LAST, row_id DESC
), pairs AS (
    SELECT pending.unique_key, stored.unique_key IS NULL AS is_new,
           pending.updated_date AS batch_updated, stored.updated_date AS stored_updated,
           to_json(pending) AS new_row, to_json(stored) AS old_row
    FROM pending LEFT JOIN stored ON stored.unique_key = pending.unique_key
), compared AS (
    SELECT *, [name FOR name IN list_sort(json_keys(new_row))
               IF (new_row ->> name) IS DISTINCT FROM (old_row ->> name)] AS differing
    FROM pairs
)
SELECT unique_key,
       CASE WHEN is_new THEN 'insert'
            WHEN coalesce(batch_updated, '-infinity') < stored_updated THEN 'stale'
            WHEN differing = [] THEN 'unchanged'
            ELSE 'update' END AS action,
       if(action = 'update', array_to_string(differing, ','), '') AS changed_fields,
       batch_updated, stored_updated
FROM compared
