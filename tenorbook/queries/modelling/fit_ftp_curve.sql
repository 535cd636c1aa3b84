WITH points AS (
    SELECT book, date_trunc('month', open_date)::DATE AS month_start,
           ln(tenor_days) AS x, vof_cof_rate::DOUBLE AS y
    FROM (${first_rows})
    WHERE vof_cof_rate IS NOT NULL AND tenor_days >= 25
),
lines AS (
    SELECT book, month_start, count(*) AS accounts,
           covar_pop(x, y) / var_pop(x) AS b, avg(y) - b * avg(x) AS a, a + b * ln(365) AS yearly
    FROM points
    GROUP BY book, month_start
    HAVING count(DISTINCT x) > 1
)
SELECT book, month_start, accounts,
       if(abs(a) <= 1e-9, 0, a) AS intercept,
       if(abs(b) <= 1e-9, 0, b) AS slope,
       if(abs(yearly) <= 1e-9, 0, yearly) AS one_year_rate
FROM lines
