SELECT * EXCLUDE (ingestion_date) FROM winners
