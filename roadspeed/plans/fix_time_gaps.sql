-- Microseconds since the vehicle's previous usable occupied fix, in fix order.
SELECT vehicle_id, ts, lon, lat, speed,
       epoch_us(ts) - lag(epoch_us(ts)) OVER (
         PARTITION BY vehicle_id ORDER BY ts, lon, lat, speed,
         direction NULLS FIRST, status NULLS FIRST, device NULLS FIRST, recv_ts NULLS FIRST,
         source_day NULLS FIRST, taxi_type NULLS FIRST, company NULLS FIRST, pstatus NULLS FIRST,
         warning NULLS FIRST, cardno NULLS FIRST, color NULLS FIRST) AS gap_us
FROM gps_fixes
WHERE status IS DISTINCT FROM '0' AND ts IS NOT NULL
  AND isfinite(lon) AND isfinite(lat) AND isfinite(speed)
