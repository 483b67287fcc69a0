-- Each invoice's distinct known products.
SELECT DISTINCT invoice_no, stock_code FROM sold WHERE invoice_no IS NOT NULL AND stock_code <> 'UNKNOWN'
