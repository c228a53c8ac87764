SELECT DISTINCT * FROM loan_messages
