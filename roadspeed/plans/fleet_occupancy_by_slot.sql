-- Vehicles reporting and vehicles carrying passengers per five-minute slot.
SELECT CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS slot, count(DISTINCT vehicle_id) AS n_vehicles,
       count(DISTINCT vehicle_id) FILTER (WHERE status IS DISTINCT FROM '0') AS n_occupied_vehicles
FROM gps_fixes WHERE ts IS NOT NULL GROUP BY 1
