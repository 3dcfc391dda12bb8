-- Each delivery once, with its labels cleaned.
SELECT DISTINCT * REPLACE (
    upper(trim(status, ' ')) AS status,
    upper(trim(complaint_type, ' ')) AS complaint_type,
    upper(trim(agency, ' ')) AS agency,
    upper(trim(borough, ' ')) AS borough
)
FROM request_feed
