-- uses: unaccepted_values
SELECT model, column_name,
       count(DISTINCT value) AS failures,
       count(value) AS failing_rows,
       if(failures > 0, 'fail', 'pass') AS status
FROM (VALUES ('raw', 'borough'), ('staging', 'borough'), ('staging', 'status'),
             ('open_requests', 'age_bucket')) AS checks (model, column_name)
LEFT JOIN unaccepted_values USING (model, column_name)
GROUP BY model, column_name
