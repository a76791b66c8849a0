-- Per file: lines, feed-file flag, accepted and rejected lines.
WITH l AS (
  SELECT file_path, regexp_matches(file_path, '(^|/)part[^/]*\.gz$') AS is_feed,
         regexp_replace(line, '\r$', '') AS c FROM feed_lines
), f AS (SELECT *, string_split(c, ',') AS a FROM l),
t AS (
  SELECT *, is_feed AND c <> '' AND len(a) = 14
      AND regexp_matches(a[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]|[0-9]{3}|[0-9]{6})Z$')
      AND TRY_CAST(replace(replace(a[6], 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL
      AND regexp_matches(a[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      AND regexp_matches(a[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      AND regexp_matches(a[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS ok
  FROM f
)
SELECT file_path, count(*) AS n_lines, bool_and(is_feed) AS is_feed,
       count(*) FILTER (WHERE ok) AS n_accepted, count(*) FILTER (WHERE is_feed AND NOT ok) AS n_rejected
FROM t GROUP BY file_path
