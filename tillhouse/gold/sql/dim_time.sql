WITH days AS (
    SELECT DATE '2016-01-01' + range::INT AS d,
        (SELECT max(ingestion_timestamp)::DATE FROM raw_orders) AS latest
    FROM range(3652)
)
SELECT d AS date_key, day(d)::INT AS day_of_month, dayofweek(d)::INT AS day_of_week,
    strftime(d, '%a') AS day_name, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
    date_trunc('week', d)::DATE AS week_start_date, month(d)::INT AS month_number,
    strftime(d, '%b') AS month_name, date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date, quarter(d)::INT AS quarter_number,
    'Q' || quarter_number AS quarter_name, date_trunc('quarter', d)::DATE AS quarter_start_date,
    year(d)::INT AS year_number, strftime(d, 'FY%Y-') || quarter_name AS fiscal_period,
    isodow(d) >= 6 AS is_weekend,
    year(d) IN (2017, 2018) AND strftime(d, '%m-%d')
            IN ('01-01', '04-21', '05-01', '09-07', '10-12', '11-02', '11-15', '12-25')
        OR d IN ('2017-02-27', '2017-02-28', '2017-04-14', '2018-02-12', '2018-02-13', '2018-03-30')
        AS is_holiday,
    ifnull(d = latest, false) AS is_today,
    ifnull(last_day(d) = last_day(latest) AND d <= latest, false) AS is_current_mtd
FROM days
