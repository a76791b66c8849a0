-- Distinct saved result rows combined per edge and slot, means weighted by count.
WITH p AS (SELECT string_split(regexp_replace(line, '[()\s]', '', 'g'), ',') AS a FROM speed_lines),
r AS (
  SELECT DISTINCT CAST(a[1] AS BIGINT) AS edge_id, CAST(a[2] AS BIGINT) AS slot, CAST(a[3] AS DOUBLE) AS avg_speed,
         CAST(a[4] AS BIGINT) AS n_points
  FROM p
  WHERE len(a) = 4
    AND regexp_matches(a[1], '^[+-]?[0-9]+$') AND regexp_matches(a[2], '^[+-]?[0-9]+$')
    AND regexp_matches(a[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(a[4], '^[+-]?[0-9]+$')
)
SELECT edge_id, slot, sum(avg_speed * n_points) / sum(n_points) AS avg_speed, sum(n_points) AS n_points
FROM r GROUP BY edge_id, slot
