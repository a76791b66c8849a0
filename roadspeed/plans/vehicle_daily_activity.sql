-- Per vehicle and UTC day: reports, occupied reports, terminals, first and last report.
SELECT vehicle_id, CAST(ts AS DATE) AS day, count(*) AS n_fixes,
       count(*) FILTER (WHERE status IS DISTINCT FROM '0') AS n_occupied,
       count(DISTINCT device) AS n_devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM gps_fixes WHERE ts IS NOT NULL GROUP BY 1, 2
