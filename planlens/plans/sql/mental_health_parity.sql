SELECT medical.year, medical.plan_id, types.benefit_type,
       mental.charge AS mental_charge, medical.charge AS medical_charge,
       CASE WHEN mental.charge IS NULL THEN 'missing' WHEN mental.charge > medical.charge THEN 'worse'
            WHEN mental.charge = medical.charge THEN 'equal' ELSE 'better' END AS verdict
FROM latest_charges medical
JOIN mental_types types ON types.counterpart = medical.benefit_type
LEFT JOIN latest_charges mental
  ON (mental.year, mental.plan_id, mental.benefit_type) = (medical.year, medical.plan_id, types.benefit_type)
WHERE medical.charge IS NOT NULL
