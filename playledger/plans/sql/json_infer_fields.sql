-- uses: json_replies, catalog
SELECT source, replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE node.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS occurrences, count(DISTINCT document) AS documents
FROM (SELECT endpoint AS source, fetch_id AS document, doc FROM json_replies WHERE doc IS NOT NULL
      UNION ALL SELECT 'catalog', line_no, doc FROM catalog),
     json_tree(doc) AS node
WHERE node.fullkey <> '$'
GROUP BY ALL
