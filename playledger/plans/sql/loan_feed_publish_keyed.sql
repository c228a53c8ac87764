SELECT DISTINCT message_id, dense_rank() OVER (ORDER BY message_id) || ' ' AS record_key,
       regexp_replace(msg_value, '[\r\n]', '', 'g') AS record_value
FROM loan_messages
WHERE msg_value IS NOT NULL
