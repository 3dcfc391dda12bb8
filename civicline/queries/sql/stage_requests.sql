-- The cleaned view. Only U+0020 is trimmed.
SELECT unique_key,
       created_date AS created_at,
       closed_date AS closed_at,
       due_date AS due_at,
       updated_date AS updated_at,
       resolution_action_updated_date AS resolution_updated_at,
       upper(trim(complaint_type, ' ')) AS complaint_type,
       trim(descriptor, ' ') AS descriptor,
       upper(trim(agency, ' ')) AS agency,
       trim(agency_name, ' ') AS agency_name,
       upper(trim(status, ' ')) AS status,
       upper(trim(borough, ' ')) AS borough,
       trim(community_board, ' ') AS community_board,
       trim(open_data_channel_type, ' ') AS channel_type,
       trim(location_type, ' ') AS location_type,
       trim(incident_zip, ' ') AS zip_code,
       trim(incident_address, ' ') AS address,
       trim(city, ' ') AS city,
       latitude,
       longitude,
       trim(resolution_description, ' ') AS resolution_description,
       load_id,
       row_id,
       updated_date AS loaded_at
FROM requests
WHERE unique_key IS NOT NULL
