-- Per ticket column: position, type name, non-null values and the table's row count.
WITH landed AS (
  SELECT CASE WHEN record_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE record_id END AS record_id,
         CASE WHEN airline_code IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE airline_code END AS airline_code,
         CASE WHEN airline_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE airline_name END AS airline_name,
         CASE WHEN flight_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE flight_number END AS flight_number,
         CASE WHEN origin_airport IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE origin_airport END AS origin_airport,
         CASE WHEN destination_airport IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE destination_airport END AS destination_airport,
         CASE WHEN departure_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE departure_datetime END AS departure_datetime,
         CASE WHEN arrival_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE arrival_datetime END AS arrival_datetime,
         CASE WHEN duration_min IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE duration_min END AS duration_min,
         CASE WHEN status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE status END AS status,
         CASE WHEN delay_min IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE delay_min END AS delay_min,
         CASE WHEN aircraft_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE aircraft_type END AS aircraft_type,
         CASE WHEN cabin_class IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE cabin_class END AS cabin_class,
         CASE WHEN seat IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE seat END AS seat,
         CASE WHEN passenger_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_id END AS passenger_id,
         CASE WHEN passenger_gender IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_gender END AS passenger_gender,
         CASE WHEN passenger_age IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_age END AS passenger_age,
         CASE WHEN passenger_nationality IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE passenger_nationality END AS passenger_nationality,
         CASE WHEN booking_datetime IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE booking_datetime END AS booking_datetime,
         CASE WHEN sales_channel IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sales_channel END AS sales_channel,
         CASE WHEN payment_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_method END AS payment_method,
         CASE WHEN ticket_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_price END AS ticket_price,
         CASE WHEN currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE currency END AS currency,
         CASE WHEN ticket_price_usd_est IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ticket_price_usd_est END AS ticket_price_usd_est,
         CASE WHEN bags_total IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bags_total END AS bags_total,
         CASE WHEN bags_checked IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bags_checked END AS bags_checked,
         CASE WHEN extract_file IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE extract_file END AS extract_file,
         extracted_at
  FROM raw_tickets
)
SELECT 'record_id' AS column_name, 1 AS position, 'string' AS data_type, count(record_id) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'airline_code' AS column_name, 2 AS position, 'string' AS data_type, count(airline_code) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'airline_name' AS column_name, 3 AS position, 'string' AS data_type, count(airline_name) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'flight_number' AS column_name, 4 AS position, 'string' AS data_type, count(flight_number) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'origin_airport' AS column_name, 5 AS position, 'string' AS data_type, count(origin_airport) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'destination_airport' AS column_name, 6 AS position, 'string' AS data_type, count(destination_airport) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'departure_datetime' AS column_name, 7 AS position, 'string' AS data_type, count(departure_datetime) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'arrival_datetime' AS column_name, 8 AS position, 'string' AS data_type, count(arrival_datetime) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'duration_min' AS column_name, 9 AS position, 'string' AS data_type, count(duration_min) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'status' AS column_name, 10 AS position, 'string' AS data_type, count(status) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'delay_min' AS column_name, 11 AS position, 'string' AS data_type, count(delay_min) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'aircraft_type' AS column_name, 12 AS position, 'string' AS data_type, count(aircraft_type) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'cabin_class' AS column_name, 13 AS position, 'string' AS data_type, count(cabin_class) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'seat' AS column_name, 14 AS position, 'string' AS data_type, count(seat) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'passenger_id' AS column_name, 15 AS position, 'string' AS data_type, count(passenger_id) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'passenger_gender' AS column_name, 16 AS position, 'string' AS data_type, count(passenger_gender) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'passenger_age' AS column_name, 17 AS position, 'string' AS data_type, count(passenger_age) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'passenger_nationality' AS column_name, 18 AS position, 'string' AS data_type, count(passenger_nationality) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'booking_datetime' AS column_name, 19 AS position, 'string' AS data_type, count(booking_datetime) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'sales_channel' AS column_name, 20 AS position, 'string' AS data_type, count(sales_channel) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'payment_method' AS column_name, 21 AS position, 'string' AS data_type, count(payment_method) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'ticket_price' AS column_name, 22 AS position, 'string' AS data_type, count(ticket_price) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'currency' AS column_name, 23 AS position, 'string' AS data_type, count(currency) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'ticket_price_usd_est' AS column_name, 24 AS position, 'string' AS data_type, count(ticket_price_usd_est) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'bags_total' AS column_name, 25 AS position, 'string' AS data_type, count(bags_total) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'bags_checked' AS column_name, 26 AS position, 'string' AS data_type, count(bags_checked) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'extract_file' AS column_name, 27 AS position, 'string' AS data_type, count(extract_file) AS non_null, count(*) AS total_rows FROM landed
UNION ALL
SELECT 'extracted_at' AS column_name, 28 AS position, 'timestamp_ntz' AS data_type, count(extracted_at) AS non_null, count(*) AS total_rows FROM landed
