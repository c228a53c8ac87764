SELECT DISTINCT * REPLACE (regexp_replace(msg_value, '[^\x00-\x7F]', '', 'g') AS msg_value) FROM loan_messages
