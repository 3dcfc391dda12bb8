-- uses: complaints_daily
FROM complaints_daily WHERE complaint_date >= '2025-06-01'
