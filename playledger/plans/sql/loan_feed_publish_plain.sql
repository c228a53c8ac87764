SELECT DISTINCT message_id, NULL::VARCHAR AS record_key,
       replace(replace(replace(msg_value, chr(10), ''), '  ', ' '), '  ', ' ') AS record_value
FROM loan_messages
WHERE msg_value IS NOT NULL
