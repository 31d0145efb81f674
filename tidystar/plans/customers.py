"""The customer cleaning job: standardise, fill, de-duplicate, report and export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidystar.operators import profiling
from tidystar.operators.cleaning import clean_customers
from tidystar.schemas import CUSTOMER_COLUMNS
from tidystar.sources.csv_files import write_csv

PREVIEW_ROWS = 20


@dataclass
class CustomerCleaning:
    cleaned: DataFrame           # one row per distinct cleaned customer row
    quality: DataFrame           # missing counts and types, before and after
    audit: DataFrame             # rows and duplicates, before and after
    preview: DataFrame           # first rows of both stages
    export_folder: str


def run_customer_cleaning(raw: DataFrame, out_folder: str) -> CustomerCleaning:
    """Clean ``raw`` customer rows (tokens already nulled) and write the results.

    The cleaned rows are written once as parquet (the base of every report, so the raw file
    is cleaned only once), exported as CSV to ``out_folder/customers_csv``, and the quality
    report, row audit and preview are written next to it as small parquet tables.
    """
    spark = raw.sparkSession
    before = raw.select(*CUSTOMER_COLUMNS)
    clean_customers(before).write.mode("overwrite").parquet(f"{out_folder}/customers_clean")
    cleaned = spark.read.parquet(f"{out_folder}/customers_clean")
    reports = {
        "quality_report": profiling.quality_report(before, cleaned),
        "row_audit": profiling.row_audit({"before": before, "after": cleaned}),
        "preview_rows": profiling.preview_rows({"before": before, "after": cleaned},
                                               CUSTOMER_COLUMNS, PREVIEW_ROWS),
    }
    for name, df in reports.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{out_folder}/reports/{name}")
    export = f"{out_folder}/customers_csv"
    write_csv(cleaned, export)
    read = {n: spark.read.parquet(f"{out_folder}/reports/{n}") for n in reports}
    return CustomerCleaning(cleaned, read["quality_report"], read["row_audit"],
                            read["preview_rows"], export)
