WITH members AS (
  SELECT search_id, page_no, plan_pos, unnest(range(len(json_keys(plan)))) AS key_pos,
         unnest(json_keys(plan)) AS column_name, unnest(json_type(plan, '$.*')) AS kind
  FROM page_plans WHERE json_type(plan) = 'OBJECT'
)
SELECT column_name,
       row_number() OVER (ORDER BY min((search_id, page_no, plan_pos, key_pos)))::INT AS column_no,
       count(*) AS n_present,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS n_nested
FROM members GROUP BY column_name
