-- uses: recommend_popular
SELECT row_number() OVER (ORDER BY rank NULLS FIRST, steam_appid, name NULLS FIRST, header_image NULLS FIRST)::INT
           AS position,
       rank, name, header_image, steam_appid
FROM recommend_popular
