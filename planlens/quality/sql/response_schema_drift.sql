WITH objects AS (
  SELECT *, count(*) OVER (PARTITION BY level) AS n_of_level
  FROM (
    SELECT 'plan' AS level, plan AS item, fetched_at FROM page_plans
    UNION ALL SELECT 'benefit', benefit, fetched_at FROM page_benefits
    UNION ALL SELECT 'cost_sharing', sharing, fetched_at FROM page_sharings
    UNION ALL SELECT 'deductible', deductible, fetched_at FROM page_deductibles
  ) WHERE json_type(item) = 'OBJECT'
), members AS (
  SELECT level, n_of_level, fetched_at,
         unnest(json_keys(item)) AS key_name, unnest(json_type(item, '$.*')) AS kind
  FROM objects
)
SELECT level, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_objects, count(*) / max(n_of_level) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM members GROUP BY ALL
