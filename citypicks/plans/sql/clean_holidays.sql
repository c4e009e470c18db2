WITH $common
SELECT date, name FROM holidays_clean
