-- uses: valid_messages
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d AS full_date,
    day(d)::INT AS day_of_month,
    dayofweek(d)::INT AS day_of_week,
    rpad(dayname(d), 9, ' ') AS day_name,
    dayname(d)[:3] AS day_name_short,
    week(d)::INT AS week_of_year,
    d - (isodow(d) - 1)::INT AS week_start_date,
    month(d)::INT AS month_number,
    rpad(monthname(d), 9, ' ') AS month_name,
    monthname(d)[:3] AS month_name_short,
    make_date(year(d), month(d), 1) AS month_start_date,
    quarter(d)::INT AS quarter_number,
    'Q' || quarter(d) AS quarter_name,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS quarter_start_date,
    year(d)::INT AS year_number,
    isodow(d) > 5 AS is_weekend,
    isodow(d) <= 5 AS is_weekday,
    d = DATE '2025-07-01' AS is_today
FROM (SELECT unnest(range(DATE '2020-01-01', DATE '2026-07-01', INTERVAL 1 DAY))::DATE AS d)
WHERE d + 1 >= (SELECT min(message_date_day) FROM valid_messages)
  AND d - 30 <= (SELECT max(message_date_day) FROM valid_messages)
