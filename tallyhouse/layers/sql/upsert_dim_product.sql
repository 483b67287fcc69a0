WITH current AS (
    SELECT
        * EXCLUDE (product_key),
        (
            SELECT min(product_key) FROM prior_products p WHERE upper(trim(p.stock_code, ' ')) = upper(m.stock_code)
        ) AS matched_key
    FROM product_members m
    WHERE product_key > 1
)
SELECT
    product_key, product_key AS prior_key, p.stock_code,
    ifnull(c.product_description, p.product_description) AS product_description,
    if(matched_key IS NULL OR c.product_description = p.product_description, 'unchanged', 'updated') AS action
FROM prior_products p LEFT JOIN current c ON matched_key = product_key
UNION ALL
SELECT
    (SELECT ifnull(max(product_key), 0) FROM prior_products) + rank() OVER (ORDER BY upper(stock_code)),
    NULL, stock_code, product_description, 'inserted'
FROM current
WHERE matched_key IS NULL
