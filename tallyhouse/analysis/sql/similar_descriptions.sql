WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS size
    FROM (
        SELECT DISTINCT upper(stock_code) AS code, unnest(string_split(upper(product_description), ' ')) AS word
        FROM product_members
        WHERE product_key > 1 AND product_description <> 'Description Unavailable'
    )
    WHERE word <> ''
)
SELECT a.code AS code_a, b.code AS code_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.code < b.code
GROUP BY a.code, b.code, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
