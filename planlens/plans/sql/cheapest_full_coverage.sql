SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY premium, plan_id)::INT AS choice_no,
       plan_id, plan_name, premium, round(premium - lowest, 2) AS surcharge
FROM (SELECT *, min(premium) OVER (PARTITION BY search_id) AS lowest FROM listings WHERE premium > 0)
JOIN listing_coverage USING (search_id, plan_id)
WHERE is_full QUALIFY choice_no <= 3
