WITH seen AS (
  SELECT search_id, plan_id, 'plans' AS source, 1 AS copies FROM stored_plans
  UNION ALL
  SELECT search_id, plan_id, 'benefits', n FROM (SELECT *, count(*) AS n FROM stored_benefits GROUP BY ALL)
  UNION ALL
  SELECT search_id, plan_id, 'deductibles', n
  FROM (SELECT *, count(*) AS n FROM stored_deductibles GROUP BY ALL)
)
SELECT search_id,
       count(DISTINCT plan_id) FILTER (source = 'plans') AS n_plans,
       count(DISTINCT plan_id) FILTER (source <> 'deductibles')
         - count(DISTINCT plan_id) FILTER (source = 'benefits') AS n_without_benefits,
       count(DISTINCT plan_id) FILTER (source <> 'benefits')
         - count(DISTINCT plan_id) FILTER (source = 'deductibles') AS n_without_deductibles,
       count(DISTINCT plan_id) - n_plans AS n_orphan_plans,
       coalesce(sum(copies - 1) FILTER (source = 'benefits'), 0)::BIGINT AS n_extra_benefit_rows,
       coalesce(sum(copies - 1) FILTER (source = 'deductibles'), 0)::BIGINT AS n_extra_deductible_rows
FROM seen GROUP BY search_id
