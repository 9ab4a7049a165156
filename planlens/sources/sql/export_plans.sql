SELECT search_id, page_no, plan_pos, plan_id AS id, plan_name AS name, premium,
       plan ->> 'metal_level' AS metal_level,
       plan ->> 'type' AS type,
       plan ->> 'design_type' AS design_type,
       plan ->> 'hsa_eligible' AS hsa_eligible,
       (coalesce(len(list_filter(json_type(plan, '$.*'), lambda kind: kind <> 'NULL')), 0)
        - coalesce(premium IS NULL AND json_type(plan, '$.premium') <> 'NULL', false)::INT
       )::INT AS n_filled
FROM page_plans
