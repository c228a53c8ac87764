SELECT application_id AS id, * FROM loan_applications
