-- Per filed day: rows, rows without time, late rows, rows of another day and the worst delay.
SELECT source_day, count(*) AS n_rows, count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE (epoch_us(recv_ts) - epoch_us(ts)) / 1e6 > 600) AS n_late,
       count(*) FILTER (WHERE CAST(ts AS DATE) <> source_day) AS n_other_day,
       max((epoch_us(recv_ts) - epoch_us(ts)) / 1e6) AS max_lag_s
FROM gps_fixes GROUP BY source_day
