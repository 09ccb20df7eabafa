SELECT 1 AS source_no, * EXCLUDE (exported_at) FROM forkwing_export
UNION ALL BY NAME
SELECT 2 AS source_no, 'peckish otter' AS platform, * EXCLUDE (exported_at) FROM otter_export
