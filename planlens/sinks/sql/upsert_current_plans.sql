WITH sightings AS (
  SELECT search_id, plan_id, plan_name, premium, false AS from_pages, 0 AS page_no, plan_pos
  FROM stored_plans
  UNION ALL
  SELECT search_id, plan_id, plan_name, premium, true, page_no, plan_pos FROM page_plans
)
SELECT fips, state, zipcode, year, plan_id, plan_name, premium, search_id,
       min(requested_at) OVER same_key AS first_seen, requested_at AS last_seen
FROM sightings JOIN slots USING (search_id)
WHERE fips IS NOT NULL AND state IS NOT NULL AND zipcode IS NOT NULL AND plan_id IS NOT NULL
WINDOW same_key AS (PARTITION BY fips, state, zipcode, year, plan_id)
QUALIFY row_number() OVER (
  same_key ORDER BY requested_at DESC, search_id DESC, from_pages DESC, page_no, plan_pos
) = 1
