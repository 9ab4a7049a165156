SELECT * FROM stored_benefits WHERE plan_id = '99990ZZ0010001'
