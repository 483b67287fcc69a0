SELECT
    (rank() OVER (ORDER BY count(*) DESC, content.product_description NULLS FIRST))::INTEGER AS position,
    min(product_description) AS product_description,
    count(*) AS row_count
FROM negative_lines
GROUP BY content.product_description
QUALIFY position <= 50
