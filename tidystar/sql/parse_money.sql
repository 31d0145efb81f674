-- Money text: commas to points, keep digits, points and minus signs, read one decimal literal.
WITH landed AS (
  SELECT CASE WHEN ticket_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_price END AS ticket_price
  FROM raw_tickets
)
SELECT raw_value, CASE WHEN regexp_full_match(regexp_replace(replace(raw_value, ',', '.'), '[^0-9.\-]', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(regexp_replace(replace(raw_value, ',', '.'), '[^0-9.\-]', '', 'g') AS DOUBLE) END AS result
FROM (SELECT DISTINCT ticket_price AS raw_value FROM landed)
