-- The scorer's fields in each row of messages.
SELECT message_id AS id, doc, sent_at, received_at, doc ->> 'member_id' AS member_id,
       doc ->> 'bc_open_to_buy' AS bc_open_to_buy, doc ->> 'total_il_high_credit_limit' AS total_il_high_credit_limit,
       doc ->> 'dti' AS dti, doc ->> 'annual_inc' AS annual_inc, doc ->> 'bc_util' AS bc_util,
       doc ->> 'int_rate' AS int_rate, doc ->> 'term' AS term, doc ->> 'loan_amnt' AS loan_amnt,
       doc ->> 'fund_rate' AS fund_rate, doc ->> 'funded_amnt' AS funded_amnt
FROM (SELECT *,
             CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                       AND NOT regexp_matches(regexp_replace(msg_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]')
                  THEN msg_value END AS doc
      FROM messages)
