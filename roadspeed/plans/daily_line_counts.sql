-- Raw and occupied lines per directory day of part*.gz files.
SELECT TRY_CAST(regexp_extract(file_path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})\.gz/[^/]*$', 2) AS DATE) AS day,
       count(*) AS n_all,
       count(*) FILTER (WHERE len(string_split(line, ',')) >= 2
                          AND string_split(line, ',')[-2] <> '0') AS n_occupied
FROM feed_lines
WHERE regexp_matches(file_path, '(^|/)part[^/]*\.gz$')
GROUP BY 1
