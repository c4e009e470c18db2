SELECT row_number() OVER (ORDER BY date, name, type) AS id, date, name, type FROM holiday_calendar
