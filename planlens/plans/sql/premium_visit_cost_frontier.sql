WITH points AS (
  SELECT search_id, plan_id, premium, visit_charge
  FROM listings JOIN visit_charges USING (search_id, plan_id) WHERE premium > 0
)
SELECT p.*, count(*) FILTER (
         p.premium <= q.premium AND p.visit_charge <= q.visit_charge
         AND (p.premium < q.premium OR p.visit_charge < q.visit_charge)) AS n_beaten
FROM points p JOIN points q USING (search_id)
GROUP BY ALL
HAVING NOT bool_or(q.premium <= p.premium AND q.visit_charge <= p.visit_charge
                   AND (q.premium < p.premium OR q.visit_charge < p.visit_charge))
