WITH failures AS (
  SELECT 'missing_key' AS rule_name, plan_id FROM stored_benefits
  WHERE '' IN (coalesce(plan_id, ''), coalesce(benefit_type, ''), coalesce(network_tier, ''))
  UNION ALL SELECT 'bad_premium', plan_id FROM stored_benefits WHERE (premium > 0) IS NOT TRUE
  UNION ALL SELECT 'unknown_coverage', plan_id FROM stored_benefits WHERE covered IS NULL
  UNION ALL SELECT 'negative_copay', plan_id FROM stored_benefits WHERE copay < 0
  UNION ALL SELECT 'bad_rate', plan_id FROM stored_benefits
  WHERE coinsurance_rate < 0 OR coinsurance_rate > 1
  UNION ALL SELECT 'no_charge', plan_id FROM stored_benefits
  WHERE covered AND copay IS NULL AND coinsurance_rate IS NULL
), rules(rule_name) AS (
  VALUES ('missing_key'), ('bad_premium'), ('unknown_coverage'), ('negative_copay'),
         ('bad_rate'), ('no_charge')
)
SELECT rule_name, count(failures.rule_name) AS n_failed, count(DISTINCT plan_id) AS n_plans,
       (SELECT count(*) FROM stored_benefits) AS n_checked
FROM rules LEFT JOIN failures USING (rule_name) GROUP BY rule_name
