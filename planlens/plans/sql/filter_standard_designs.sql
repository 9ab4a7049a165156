SELECT search_id, plan_pos, plan_id, plan_name, premium, metal_level, plan_type, design_type
FROM stored_plans WHERE regexp_full_match(design_type, 'DESIGN[1-5]')
