-- Kept trajectories: occupied usable fixes cut at gaps of 180 s or more, at least 3 fixes.
WITH f AS (
  SELECT * FROM gps_fixes
  WHERE status IS DISTINCT FROM '0' AND ts IS NOT NULL
    AND isfinite(lon) AND isfinite(lat) AND isfinite(speed)
), g AS (
  SELECT *, row_number() OVER w AS rn,
         epoch_us(ts) - lag(epoch_us(ts)) OVER w AS gap_us
  FROM f
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, lon, lat, speed,
               direction NULLS FIRST, status NULLS FIRST, device NULLS FIRST, recv_ts NULLS FIRST,
               source_day NULLS FIRST, taxi_type NULLS FIRST, company NULLS FIRST, pstatus NULLS FIRST,
               warning NULLS FIRST, cardno NULLS FIRST, color NULLS FIRST)
), b AS (
  SELECT *, sum(CASE WHEN gap_us IS NULL OR gap_us >= 180000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS tr
  FROM g
), c AS (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id, tr) AS n FROM b
), k AS (SELECT * FROM c WHERE n >= 3)
SELECT vehicle_id, taxi_type, company, lon, lat, ts, device, speed, direction, pstatus, warning,
       cardno, status, color, source_day, recv_ts,
       CAST(dense_rank() OVER (PARTITION BY vehicle_id ORDER BY tr) - 1 AS INTEGER) AS traj_seq,
       CAST(row_number() OVER (PARTITION BY vehicle_id, tr ORDER BY rn) - 1 AS INTEGER) AS point_idx
FROM k
