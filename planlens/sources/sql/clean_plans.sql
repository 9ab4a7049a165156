SELECT * EXCLUDE (issuer, notes) FROM stored_plans
