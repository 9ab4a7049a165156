SELECT search_id, plan_id, benefit_type, min(fetched_at) AS first_seen
FROM page_benefits
SEMI JOIN (FROM charged_benefits WHERE covered_mental_type IS NOT NULL) USING (plan_id, benefit_type)
WHERE NOT covered
GROUP BY ALL
