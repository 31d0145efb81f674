"""Column lists, vocabularies and warehouse table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 columns a ticket extract must carry, in file order.
TICKET_COLUMNS = (
    "record_id", "airline_code", "airline_name", "flight_number", "origin_airport",
    "destination_airport", "departure_datetime", "arrival_datetime", "duration_min", "status",
    "delay_min", "aircraft_type", "cabin_class", "seat", "passenger_id", "passenger_gender",
    "passenger_age", "passenger_nationality", "booking_datetime", "sales_channel",
    "payment_method", "ticket_price", "currency", "ticket_price_usd_est", "bags_total",
    "bags_checked",
)

# Landing columns added when an extract file is stored: source file name and landing time.
LANDING_COLUMNS = ("extract_file", "extracted_at")

CUSTOMER_COLUMNS = ("customer_id", "name", "gender", "signup_date", "spend", "city", "category")

# Missing-value tokens of the common CSV readers: an exact, case-sensitive match becomes null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Ticket columns by cleaning rule.
CODE_COLUMNS = ("airline_code", "origin_airport", "destination_airport", "status",
                "cabin_class", "payment_method", "currency")
FILLED_CODE_COLUMNS = ("passenger_nationality", "sales_channel")
TIMESTAMP_COLUMNS = ("departure_datetime", "arrival_datetime", "booking_datetime")
NUMERIC_COLUMNS = ("ticket_price_usd_est", "duration_min", "delay_min", "passenger_age",
                   "bags_total", "bags_checked")
# Numeric columns re-typed when an already cleaned file is loaded.
RESTORED_NUMERIC_COLUMNS = ("duration_min", "delay_min", "passenger_age", "ticket_price",
                            "ticket_price_usd_est", "bags_total", "bags_checked")

# Spanish calendar names, upper case without accents, January first and Monday first.
MONTH_NAMES = ("ENERO", "FEBRERO", "MARZO", "ABRIL", "MAYO", "JUNIO", "JULIO", "AGOSTO",
               "SEPTIEMBRE", "OCTUBRE", "NOVIEMBRE", "DICIEMBRE")
DAY_NAMES = ("LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO")

UNKNOWN = "UNKNOWN"
UNKNOWN_DATE_NAME = "DESCONOCIDO"
UNKNOWN_AIRLINE_NAME = "DESCONOCIDA"

# Text limits (characters) of the warehouse columns each ticket field is stored in.
TEXT_LIMITS = {
    "airline_code": 10, "airline_name": 100, "flight_number": 20, "origin_airport": 10,
    "destination_airport": 10, "status": 30, "aircraft_type": 30, "seat": 10,
    "passenger_id": 50, "passenger_gender": 15, "passenger_nationality": 50,
    "sales_channel": 30, "payment_method": 30, "cabin_class": 30, "currency": 10,
}
SMALLINT_MEASURES = ("duration_min", "delay_min", "passenger_age", "bags_total", "bags_checked")
PRICE_MEASURES = (("ticket_price", "price"), ("ticket_price_usd_est", "price_usd"))


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, SH, BY = T.TimestampNTZType(), T.ShortType(), T.ByteType()
MONEY = T.DecimalType(12, 2)

DIM_DATE = _schema(("date_key", I, False), ("date", T.DateType(), True), ("day", BY, True),
                   ("month", BY, True), ("month_name", S, False), ("quarter", BY, True),
                   ("year", SH, True), ("iso_weekday", BY, True), ("day_name", S, False),
                   ("is_weekend", B, False))
DIM_AIRLINE = _schema(("airline_key", I, False), ("airline_code", S, False),
                      ("airline_name", S, False))
DIM_AIRPORT = _schema(("airport_key", I, False), ("airport_code", S, False))
DIM_PASSENGER = _schema(("passenger_key", L, False), ("passenger_id", S, False),
                        ("gender", S, False), ("age", SH, True), ("nationality", S, False),
                        ("valid_from", TS, False), ("valid_to", TS, False),
                        ("is_current", B, False))
DIM_FLIGHT = _schema(("flight_key", I, False), ("flight_number", S, False),
                     ("aircraft_type", S, False))
DIM_STATUS = _schema(("status_key", I, False), ("status", S, False))
DIM_SALE = _schema(("sale_key", I, False), ("sales_channel", S, False),
                   ("payment_method", S, False), ("currency", S, False),
                   ("cabin_class", S, False))
FACT_TICKET = _schema(
    ("ticket_key", L, False), ("record_id", L, False), ("occurrence_id", S, False),
    ("airline_key", I, False), ("flight_key", I, False), ("origin_key", I, False),
    ("destination_key", I, False), ("passenger_key", L, False),
    ("departure_date_key", I, False), ("arrival_date_key", I, False),
    ("booking_date_key", I, False), ("status_key", I, False), ("sale_key", I, False),
    ("departure_ts", TS, True), ("arrival_ts", TS, True), ("booking_ts", TS, True),
    ("seat", S, True), ("duration_min", SH, True), ("delay_min", SH, True),
    ("price", MONEY, True), ("price_usd", MONEY, True), ("bags_total", SH, False),
    ("bags_checked", SH, False), ("ticket_count", SH, False), ("loaded_at", TS, False))

WAREHOUSE_SCHEMAS = {
    "dim_date": DIM_DATE, "dim_airline": DIM_AIRLINE, "dim_airport": DIM_AIRPORT,
    "dim_passenger": DIM_PASSENGER, "dim_flight": DIM_FLIGHT, "dim_status": DIM_STATUS,
    "dim_sale": DIM_SALE, "fact_ticket": FACT_TICKET,
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)
