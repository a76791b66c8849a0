-- Feed rows whose status is not exactly '0' (null counts as occupied).
SELECT * FROM gps_fixes WHERE status IS DISTINCT FROM '0'
