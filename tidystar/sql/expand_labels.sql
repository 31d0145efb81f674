-- Customer gender: standardised code, M and F expanded to Spanish words.
WITH landed AS (
  SELECT CASE WHEN gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE gender END AS gender
  FROM raw_customers
)
SELECT raw_value,
       CASE upper(trim(regexp_replace(raw_value, '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')))
         WHEN 'M' THEN 'Masculino' WHEN 'F' THEN 'Femenino'
         ELSE upper(trim(regexp_replace(raw_value, '[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'))) END AS result
FROM (SELECT DISTINCT gender AS raw_value FROM landed)
