-- Lines of part*.gz files that do not parse, with the first failing reason.
WITH l AS (
  SELECT file_path, line, regexp_replace(line, '\r$', '') AS c FROM feed_lines
  WHERE regexp_matches(file_path, '(^|/)part[^/]*\.gz$')
), f AS (SELECT *, string_split(c, ',') AS a FROM l),
t AS (
  SELECT *,
    CASE WHEN len(a) = 14 AND regexp_matches(a[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]|[0-9]{3}|[0-9]{6})Z$')
         THEN TRY_CAST(replace(replace(a[6], 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts_,
    len(a) = 14
      AND regexp_matches(a[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      AND regexp_matches(a[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
      AND regexp_matches(a[8], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS nums_ok
  FROM f
), r AS (
  SELECT file_path, line,
    CASE WHEN c = '' THEN 'blank'
         WHEN len(a) <> 14 THEN 'field_count'
         WHEN ts_ IS NULL THEN 'bad_time'
         WHEN NOT nums_ok THEN 'bad_number' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
