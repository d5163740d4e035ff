-- Every text found in a date column, with the first accepted format that reads it. A text is in a
-- format if writing its date back in that format gives the same text, ignoring case.
WITH texts AS (
    SELECT order_date AS text FROM bronze_sales
    UNION SELECT join_date FROM bronze_customers
    UNION SELECT last_update FROM bronze_products
    UNION SELECT open_date FROM bronze_stores
    UNION SELECT calendar_date FROM bronze_calendar
    UNION SELECT unnest(regexp_extract_all(
        line_text, '[A-Za-z]+ \d\d, \d{4}|[A-Za-z0-9]+[/-]\d\d[/-]\d+')) FROM landing_lines
),
readings AS (
    SELECT text, unnest([
        {'rank': 1, 'name': 'dd/MM/yyyy', 'date': try_strptime(text, '%d/%m/%Y'),
         'back': strftime(try_strptime(text, '%d/%m/%Y'), '%d/%m/%Y')},
        {'rank': 2, 'name': 'MMMM/dd/yyyy', 'date': try_strptime(text, '%B/%d/%Y'),
         'back': strftime(try_strptime(text, '%B/%d/%Y'), '%B/%d/%Y')},
        {'rank': 3, 'name': 'yyyy-MM-dd', 'date': try_strptime(text, '%Y-%m-%d'),
         'back': strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d')},
        {'rank': 4, 'name': 'MM/dd/yyyy', 'date': try_strptime(text, '%m/%d/%Y'),
         'back': strftime(try_strptime(text, '%m/%d/%Y'), '%m/%d/%Y')},
        {'rank': 5, 'name': 'dd-MM-yyyy', 'date': try_strptime(text, '%d-%m-%Y'),
         'back': strftime(try_strptime(text, '%d-%m-%Y'), '%d-%m-%Y')},
        {'rank': 6, 'name': 'MMMM dd, yyyy', 'date': try_strptime(text, '%B %d, %Y'),
         'back': strftime(try_strptime(text, '%B %d, %Y'), '%B %d, %Y')}
    ]) AS reading
    FROM texts
)
SELECT text,
       arg_min(reading.name, reading.rank) AS date_format,
       CAST(arg_min(reading.date, reading.rank) AS DATE) AS date
FROM readings
WHERE lower(reading.back) = lower(text)
GROUP BY text
