-- uses: date_readings
SELECT date AS calendar_date, fiscal_period, is_holiday, max(ctrl_timestamp) AS ctrl_timestamp
FROM bronze_calendar AS b LEFT JOIN date_readings ON text = b.calendar_date
WHERE b.calendar_date || fiscal_period IS NOT NULL AND is_holiday IS NOT NULL
GROUP BY ALL
