"""Run one job over a data folder and save its result: ``python -m salesflow JOB FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from salesflow.plans import archive, books, corrections, customers, deliveries, demo, dimensions, expansion, exports, incremental, landing, messages, reports
from salesflow.streaming import sales_report

JOBS = {
    "enrich_sales_report": reports.enrich_sales_report,
    "enrich_sales_basic": reports.enrich_sales_basic,
    "enrich_sales_iso": reports.enrich_sales_iso,
    "enrich_sales_lineage": reports.enrich_sales_lineage,
    "daily_counts": reports.daily_counts,
    "daily_branch_sales": reports.daily_branch_sales,
    "monthly_category_profit": reports.monthly_category_profit,
    "channel_sales_by_year": reports.channel_sales_by_year,
    "region_iso_sales": reports.region_iso_sales,
    "salesperson_sales": reports.salesperson_sales,
    "loss_making_sales": reports.loss_making_sales,
    "distinct_source_files": reports.distinct_source_files,
    "check_report_contract": reports.check_report_contract,
    "report_table_load": reports.report_table_load,
    "unmatched_sales": reports.unmatched_sales,
    "repeated_sale_rows": reports.repeated_sale_rows,
    "transaction_id_collisions": reports.transaction_id_collisions,
    "late_rows_by_file": reports.late_rows_by_file,
    "high_water_mark": incremental.high_water_mark,
    "pending_files": incremental.pending_files,
    "skipped_files": incremental.skipped_files,
    "merge_file_ledger": incremental.merge_file_ledger,
    "load_after_mark": incremental.load_after_mark,
    "load_new_files": incremental.load_new_files,
    "product_dimension_names": dimensions.product_dimension_names,
    "employee_dimension_names": dimensions.employee_dimension_names,
    "product_codes": dimensions.product_codes,
    "parse_archive_sales": archive.parse_archive_sales,
    "archive_date_quarantine": archive.archive_date_quarantine,
    "category_bounds": archive.category_bounds,
    "expand_sales": expansion.expand_sales,
    "write_daily_chunk_files": expansion.write_daily_chunk_files,
    "export_us_airports_csv": exports.export_us_airports_csv,
    "export_us_airports_jdbc": exports.export_us_airports_jdbc,
    "create_table_once": exports.create_table_once,
    "scan_jdbc_catalog": exports.scan_jdbc_catalog,
    "publish_json": messages.publish_json,
    "book_records": messages.book_records,
    "publish_books": messages.publish_books,
    "stream_json_topic": messages.stream_json_topic,
    "stream_sales_report": sales_report.stream_sales_report,
    "backfill_missed_sales": deliveries.backfill_missed_sales,
    "replace_changed_files": deliveries.replace_changed_files,
    "load_csv_sales": deliveries.load_csv_sales,
    "database_report_load": deliveries.database_report_load,
    "delivery_corrections": corrections.delivery_corrections,
    "restate_daily_sales": corrections.restate_daily_sales,
    "landing_folder_changes": landing.landing_folder_changes,
    "json_field_types": landing.json_field_types,
    "customer_retention": customers.customer_retention,
    "book_catalogue": books.book_catalogue,
    "live_sales_demo": demo.live_sales_demo,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m salesflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="data folder holding <table>.parquet datasets (any Hadoop URI)")
    parser.add_argument("output", help="where to save the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "errorifexists"])
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"salesflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
