-- Passenger gender: standardised code, Spanish and English words folded onto M and F.
WITH landed AS (
  SELECT CASE WHEN passenger_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_gender END AS passenger_gender
  FROM raw_tickets
)
SELECT raw_value,
       CASE upper(trim(regexp_replace(raw_value, '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))
         WHEN 'MASCULINO' THEN 'M' WHEN 'MALE' THEN 'M'
         WHEN 'FEMENINO' THEN 'F' WHEN 'FEMALE' THEN 'F'
         ELSE upper(trim(regexp_replace(raw_value, '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) END AS result
FROM (SELECT DISTINCT passenger_gender AS raw_value FROM landed)
