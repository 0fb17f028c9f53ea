-- Calendar and cyclic features of the application time.
WITH turns AS (
    SELECT row_id, applied_at AS t, month(t) / 12 AS month_turn, day(t) / 31 AS day_turn,
           (isodow(t) - 1) / 7 AS weekday_turn, dayofyear(t) / 365 AS yearday_turn,
           floor(epoch(t::TIME)) / 86400 AS clock_turn, (day(t) - 1) / day(last_day(t)) AS in_month_turn,
           (dayofyear(t) - 1) / dayofyear(make_date(year(t), 12, 31)) AS in_year_turn
    FROM loans
)
SELECT row_id, year(t)::INT AS applied_year, isodow(t) >= 6 AS is_weekend,
       round(sin(2 * pi() * month_turn), 9) + 0 AS month_sin,
       round(cos(2 * pi() * month_turn), 9) + 0 AS month_cos,
       round(sin(2 * pi() * day_turn), 9) + 0 AS day_sin,
       round(cos(2 * pi() * day_turn), 9) + 0 AS day_cos,
       round(sin(2 * pi() * weekday_turn), 9) + 0 AS weekday_sin,
       round(cos(2 * pi() * weekday_turn), 9) + 0 AS weekday_cos,
       round(sin(2 * pi() * yearday_turn), 9) + 0 AS yearday_sin,
       round(cos(2 * pi() * yearday_turn), 9) + 0 AS yearday_cos,
       round(sin(2 * pi() * clock_turn), 9) + 0 AS clock_sin,
       round(cos(2 * pi() * clock_turn), 9) + 0 AS clock_cos,
       round(sin(2 * pi() * in_month_turn), 9) + 0 AS in_month_sin,
       round(cos(2 * pi() * in_month_turn), 9) + 0 AS in_month_cos,
       round(sin(2 * pi() * in_year_turn), 9) + 0 AS in_year_sin,
       round(cos(2 * pi() * in_year_turn), 9) + 0 AS in_year_cos
FROM turns
