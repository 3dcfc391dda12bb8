-- uses: page_fields
SELECT page_id, record_no, load_id,
       max(text) FILTER (name = 'unique_key') AS unique_key,
       max(as_time) FILTER (name = 'created_date') AS created_date,
       max(as_time) FILTER (name = 'closed_date') AS closed_date,
       max(text) FILTER (name = 'agency') AS agency,
       max(text) FILTER (name = 'agency_name') AS agency_name,
       max(text) FILTER (name = 'complaint_type') AS complaint_type,
       max(text) FILTER (name = 'descriptor') AS descriptor,
       max(text) FILTER (name = 'location_type') AS location_type,
       max(text) FILTER (name = 'incident_zip') AS incident_zip,
       max(text) FILTER (name = 'incident_address') AS incident_address,
       max(text) FILTER (name = 'city') AS city,
       max(text) FILTER (name = 'status') AS status,
       max(as_time) FILTER (name = 'due_date') AS due_date,
       max(text) FILTER (name = 'resolution_description') AS resolution_description,
       max(as_time) FILTER (name = 'resolution_action_updated_date')
           AS resolution_action_updated_date,
       max(text) FILTER (name = 'community_board') AS community_board,
       max(text) FILTER (name = 'bbl') AS bbl,
       max(text) FILTER (name = 'borough') AS borough,
       max(text) FILTER (name = 'x_coordinate_state_plane') AS x_coordinate_state_plane,
       max(text) FILTER (name = 'y_coordinate_state_plane') AS y_coordinate_state_plane,
       max(text) FILTER (name = 'open_data_channel_type') AS open_data_channel_type,
       max(text) FILTER (name = 'park_facility_name') AS park_facility_name,
       max(text) FILTER (name = 'park_borough') AS park_borough,
       max(as_number) FILTER (name = 'latitude') AS latitude,
       max(as_number) FILTER (name = 'longitude') AS longitude,
       max(as_time) FILTER (name = 'updated_date') AS updated_date
FROM page_fields
GROUP BY ALL
