-- One row per distinct report content with its earliest arrival.
SELECT vehicle_id, taxi_type, company, lon, lat, ts, device, speed, direction, pstatus, warning, cardno,
       status, color, min_by(source_day, recv_ts) AS source_day, min(recv_ts) AS recv_ts
FROM gps_fixes
GROUP BY ALL
