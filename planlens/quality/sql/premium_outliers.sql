SELECT *, CASE WHEN premium > 3 * peer_median THEN 'high'
               WHEN premium < peer_median / 3 THEN 'low' END AS direction
FROM (
  SELECT search_id, plan_id, premium,
         median(premium) OVER peers AS peer_median, count(*) OVER peers AS n_peers
  FROM listings JOIN slots USING (search_id) WHERE premium IS NOT NULL
  WINDOW peers AS (PARTITION BY state, year, metal_level)
) WHERE direction IS NOT NULL
