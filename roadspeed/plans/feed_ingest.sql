-- Well-formed lines of part*.gz files as typed fixes with the directory's day.
WITH l AS (
  SELECT file_path, regexp_replace(line, '\r$', '') AS c FROM feed_lines
  WHERE regexp_matches(file_path, '(^|/)part[^/]*\.gz$')
), f AS (SELECT file_path, c, string_split(c, ',') AS a FROM l),
t AS (
  SELECT *,
    CASE WHEN len(a) = 14 AND regexp_matches(a[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]|[0-9]{3}|[0-9]{6})Z$')
         THEN TRY_CAST(replace(replace(a[6], 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts_,
    CASE WHEN len(a) = 14 AND regexp_matches(a[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(a[4] AS DOUBLE) END AS lon_,
    CASE WHEN len(a) = 14 AND regexp_matches(a[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(a[5] AS DOUBLE) END AS lat_,
    CASE WHEN len(a) = 14 AND regexp_matches(a[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(a[8] AS DOUBLE) END AS speed_
  FROM f
)
SELECT a[1] AS vehicle_id, a[2] AS taxi_type, a[3] AS company, lon_ AS lon, lat_ AS lat, ts_ AS ts,
       a[7] AS device, speed_ AS speed,
       CASE WHEN regexp_matches(a[9], '^[+-]?[0-9]+$') THEN TRY_CAST(a[9] AS INTEGER) END AS direction,
       a[10] AS pstatus, a[11] AS warning, a[12] AS cardno, a[13] AS status, a[14] AS color,
       TRY_CAST(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.gz/[^/]*$', 2) AS DATE) AS source_day
FROM t
WHERE c <> '' AND len(a) = 14 AND ts_ IS NOT NULL AND isfinite(lon_) AND isfinite(lat_) AND isfinite(speed_)
