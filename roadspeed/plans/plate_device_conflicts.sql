-- Plates with two or more terminals and their share of all rows.
SELECT vehicle_id, count(DISTINCT device) AS n_devices, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM gps_fixes) AS row_share
FROM gps_fixes GROUP BY vehicle_id HAVING count(DISTINCT device) >= 2
