-- uses: archive_fields, distinct_messages as messages, message_fields
-- The id is the day on which a message was received, and null for the archive.
SELECT * REPLACE (NULL::DATE AS id) FROM archive_fields
UNION ALL BY NAME
SELECT * REPLACE (make_timestamp(epoch_us(received_at))::DATE AS id) FROM message_fields
