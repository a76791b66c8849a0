WITH seen AS (
    SELECT DISTINCT vehicle_id, device, ts, lon, lat, status
    FROM gps_fixes
    WHERE ts IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -80 AND 80
),
linked AS (
    SELECT *, status IS DISTINCT FROM '0' AS occupied,
        lag(ts) OVER w AS prev_ts, lag(status IS DISTINCT FROM '0') OVER w AS prev_occupied
    FROM seen
    WINDOW w AS (PARTITION BY vehicle_id, device ORDER BY ts, lon, lat, status NULLS FIRST)
),
numbered AS (
    SELECT *, sum(CASE WHEN occupied AND prev_occupied AND epoch_us(ts) - epoch_us(prev_ts) < 180000000 THEN 0 ELSE 1 END)
        OVER (PARTITION BY vehicle_id, device ORDER BY ts, lon, lat, status NULLS FIRST) AS run
    FROM linked
),
trips AS (
    SELECT min(ts) AS start, max(ts) AS stop,
        first(lon ORDER BY ts, lon, lat, status NULLS FIRST) AS lon1, first(lat ORDER BY ts, lon, lat, status NULLS FIRST) AS lat1,
        last(lon ORDER BY ts, lon, lat, status NULLS FIRST) AS lon2, last(lat ORDER BY ts, lon, lat, status NULLS FIRST) AS lat2
    FROM numbered
    WHERE occupied
    GROUP BY vehicle_id, device, run
    HAVING count(*) >= 3
)
SELECT CAST(hour(start) AS INTEGER) AS hour,
    CAST(floor(lon1 * 100) AS BIGINT) AS from_lon, CAST(floor(lat1 * 100) AS BIGINT) AS from_lat,
    CAST(floor(lon2 * 100) AS BIGINT) AS to_lon, CAST(floor(lat2 * 100) AS BIGINT) AS to_lat,
    count(*) AS n_trips, avg((epoch_us(stop) - epoch_us(start)) / 1e6) AS avg_duration_s
FROM trips
GROUP BY ALL
