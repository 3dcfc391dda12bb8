SELECT DISTINCT * EXCLUDE (load_id, received_at),
       '1751950800' AS load_id,
       '1751950800/' || delivery_id || '/0' AS row_id
FROM request_feed
