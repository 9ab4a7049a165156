SELECT search_id,
       row_number() OVER (
         PARTITION BY search_id ORDER BY premium NULLS LAST, plan_id NULLS LAST, plan_pos
       ) AS premium_rank,
       plan_pos, plan_id, plan_name, premium
FROM (SELECT DISTINCT * FROM stored_plans)
QUALIFY premium_rank <= 25
