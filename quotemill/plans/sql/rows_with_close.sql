SELECT * FROM typed WHERE close IS NOT NULL
