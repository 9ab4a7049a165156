WITH charges AS (
  SELECT * FROM (
    SELECT *, unnest((SELECT list(benefit_type) FROM mental_types)) AS benefit_type
    FROM (SELECT DISTINCT year, plan_id FROM latest_benefits)
  ) LEFT JOIN latest_charges USING (year, plan_id, benefit_type)
)
SELECT later.year, plan_id, benefit_type, earlier.charge AS old_charge, later.charge AS new_charge,
       CASE WHEN old_charge IS NULL THEN 'gained' WHEN new_charge IS NULL THEN 'lost'
            WHEN new_charge > old_charge THEN 'dearer' ELSE 'cheaper' END AS change
FROM charges earlier JOIN charges later USING (plan_id, benefit_type)
WHERE later.year = earlier.year + 1 AND earlier.charge IS DISTINCT FROM later.charge
