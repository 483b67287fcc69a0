SELECT metric, row_count
FROM raw_profile
UNPIVOT (row_count FOR metric IN (negative_quantity, zero_quantity, negative_unit_price, zero_unit_price))
