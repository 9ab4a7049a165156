SELECT search_id,
       (row_number() OVER (PARTITION BY search_id ORDER BY page_no, page_plans.plan_pos) - 1)::INT
         AS plan_pos,
       plan_id, plan_name, premium,
       plan ->> 'metal_level' AS metal_level,
       plan ->> 'type' AS plan_type,
       plan ->> 'design_type' AS design_type,
       plan ->> '$.issuer.id' AS issuer_id,
       plan ->> '$.issuer.name' AS issuer_name
FROM page_plans
