WITH snapshots AS (
  SELECT search_id, plans, lag(search_id) OVER slot AS previous_search_id, lag(plans) OVER slot AS earlier
  FROM (SELECT search_id, list_distinct(list(plan_id)) AS plans FROM stored_plans GROUP BY ALL)
  JOIN slots USING (search_id)
  WINDOW slot AS (PARTITION BY fips, state, zipcode, year ORDER BY requested_at, search_id)
  QUALIFY previous_search_id IS NOT NULL
)
SELECT search_id, previous_search_id,
       unnest(list_filter(plans, lambda id: id NOT IN earlier)) AS plan_id, 'entered' AS change
FROM snapshots
UNION ALL
SELECT search_id, previous_search_id, unnest(list_filter(earlier, lambda id: id NOT IN plans)), 'left'
FROM snapshots
