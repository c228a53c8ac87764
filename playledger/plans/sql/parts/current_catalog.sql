-- uses: catalog
SELECT * FROM catalog WHERE appid IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY appid)
