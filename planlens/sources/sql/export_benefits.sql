SELECT search_id, plan_id, plan_name, premium, benefit_type, benefit_name, covered,
       network_tier, copay, coinsurance_rate, display_string
FROM page_sharings
