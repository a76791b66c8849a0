-- Matched fixes and result rows per UTC day of the saved results' slots.
WITH p AS (SELECT string_split(regexp_replace(line, '[()\s]', '', 'g'), ',') AS a FROM speed_lines),
r AS (
  SELECT CAST(a[2] AS BIGINT) AS slot, CAST(a[4] AS BIGINT) AS n_points
  FROM p
  WHERE len(a) = 4
    AND regexp_matches(a[1], '^[+-]?[0-9]+$') AND regexp_matches(a[2], '^[+-]?[0-9]+$')
    AND regexp_matches(a[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(a[4], '^[+-]?[0-9]+$')
)
SELECT CAST(make_timestamp(slot * 300 * 1000000) AS DATE) AS day, sum(n_points) AS n_matched, count(*) AS n_rows
FROM r GROUP BY 1
