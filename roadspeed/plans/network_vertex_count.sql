-- Distinct node ids named by source or target of any row.
SELECT count(DISTINCT n) AS n_vertices FROM (
  SELECT source AS n FROM road_edges UNION ALL SELECT target FROM road_edges) WHERE n IS NOT NULL
