-- uses: distinct_messages as messages, message_fields
SELECT id AS message_id, doc IS NOT NULL AS parsed, * EXCLUDE (id, doc, sent_at, received_at) FROM message_fields
