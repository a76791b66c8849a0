-- Raw and occupied lines per calendar month of the directory day.
WITH d AS (
  SELECT TRY_CAST(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.gz/[^/]*$', 2) AS DATE) AS day,
         line
  FROM feed_lines WHERE regexp_matches(file_path, '(^|/)part[^/]*\.gz$')
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_all,
       count(*) FILTER (WHERE len(string_split(line, ',')) >= 2
                          AND string_split(line, ',')[-2] <> '0') AS n_occupied
FROM d GROUP BY 1
