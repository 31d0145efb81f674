-- Canonical natural key: ends stripped, null or empty to UNKNOWN, upper-cased.
WITH landed AS (
  SELECT CASE WHEN passenger_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_id END AS passenger_id
  FROM raw_tickets
)
SELECT raw_value, upper(coalesce(nullif(regexp_replace(raw_value, '^[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), 'UNKNOWN')) AS result
FROM (SELECT DISTINCT passenger_id AS raw_value FROM landed)
