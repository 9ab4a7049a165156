SELECT search_id, plan_pos, plan_id, plan_name, premium, metal_level, plan_type, design_type
FROM stored_plans JOIN slots USING (search_id)
WHERE fips = '00417' AND state = 'AV' AND zipcode = '00233' AND year = 2025
