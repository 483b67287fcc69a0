-- The date dimension.
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_key,
    day AS full_date,
    year(day)::SMALLINT AS calendar_year,
    quarter(day)::TINYINT AS calendar_quarter,
    month(day)::TINYINT AS calendar_month,
    strftime(day, '%B') AS month_name,
    weekofyear(day)::TINYINT AS week_of_year,
    dayofmonth(day)::TINYINT AS day_of_month,
    strftime(day, '%A') AS day_name,
    (dayofweek(day) + 1)::TINYINT AS day_of_week,
    (isodow(day) > 5)::TINYINT AS is_weekend
FROM (SELECT DISTINCT day FROM dated)
