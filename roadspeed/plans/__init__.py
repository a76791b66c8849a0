"""End-to-end jobs.  Each public function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of Parquet tables named after their contents
(``gps_fixes.parquet``, ``road_edges.parquet``, ...).
"""
