-- uses: text_cleaned, integer_cleaned
SELECT * REPLACE ({'application': id, 'rules': 'text'} AS id) FROM text_cleaned
UNION ALL BY NAME
SELECT * REPLACE ({'application': id, 'rules': 'integer'} AS id) FROM integer_cleaned
