SELECT * FROM stored_benefits SEMI JOIN mental_types USING (benefit_type)
