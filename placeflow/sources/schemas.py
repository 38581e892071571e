"""Declared schemas of the landed tables (Spark DDL).

Loading casts every landed column to its declared type, so a file that lands
with a drifted type is either coerced or fails loudly instead of silently
changing downstream arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

SPLIT = "array<struct<user_id:bigint,revenue:double,tax_included_revenue:double,role:string>>"
ASSIGNMENT = ("array<struct<user_id:bigint,role:string,ratio:double,amount_before_tax:double,"
              "amount_after_tax:double>>")

DECLARED = {
    "recruiters": "user_id bigint, english_name string, chinese_name string, email string, team_id bigint, "
                  "team_name string, status string, join_date date, leave_date date, base_salary decimal(18,2), "
                  "updated_at timestamp_ntz",
    "companies": "client_id bigint, name string, industry string, city string, owner_id bigint, "
                 "date_added timestamp_ntz",
    "contracts": "contract_id bigint, client_id bigint, start_date date, expire_date date, payment_terms string, "
                 "invalid int, is_deleted int, date_added timestamp_ntz",
    "job_orders": "job_id bigint, client_id bigint, added_by_id bigint, job_title string, job_status string, "
                  "date_added timestamp_ntz, open_date date, close_date date, total_count int, "
                  "annual_salary decimal(18,2), fee_rate double, revenue decimal(18,2), is_deleted int, "
                  "last_update timestamp_ntz",
    "submissions": "submission_id bigint, job_id bigint, candidate_id bigint, user_id bigint, "
                   "date_added timestamp_ntz, onboard_date date, active int",
    "activities": "activity_id bigint, kind string, submission_id bigint, user_id bigint, job_id bigint, "
                  "client_id bigint, event_time timestamp_ntz, date_added timestamp_ntz, round int, status string, "
                  "annual_salary decimal(18,2), revenue decimal(18,2), hunter_fee decimal(18,2), "
                  "probation_date date, contract_type string, active int",
    "invoices": "invoice_id bigint, job_id bigint, client_id bigint, user_id bigint, invoice_amount decimal(18,2), "
                "payment_received decimal(18,2), status string, date_added timestamp_ntz, sent_date date, "
                f"payment_received_date date, estimate_payment_date date, payment_days int, splits {SPLIT}",
    "forecasts": "forecast_id bigint, job_id bigint, charge_package decimal(18,2), fee_rate double, "
                 "forecast_fee decimal(18,2), close_date date, last_stage string, added_by_id bigint, "
                 f"last_update_by_id bigint, last_update timestamp_ntz, assignments {ASSIGNMENT}",
    "org_charts": "mapping_id bigint, organization_id bigint, org_name string, client_id bigint, client_name string, "
                  "added_by_id bigint, date_added timestamp_ntz, last_update timestamp_ntz, is_current int, "
                  "is_deleted int, content string",
    "candidates": "candidate_id bigint, english_name string, chinese_name string, title string, company_id bigint, "
                  "mobile string, email string, date_added timestamp_ntz",
    "cost_lines": "source_file string, row_no int, imported_at timestamp_ntz, booked_on date, category string, "
                  "sub_category string, consultant string, department string, position_ref string, "
                  "client_name string, description string, amount decimal(18,2), base_salary decimal(18,2), "
                  "social_insurance decimal(18,2), housing_fund decimal(18,2), bonus decimal(18,2), "
                  "allowance decimal(18,2)",
    "sheet_cells": "file_path string, sheet string, row_no int, col_no int, value string, imported_at timestamp_ntz",
}


def declared_schema(table: str) -> StructType:
    return _parse_datatype_string(DECLARED[table])


def apply_declared(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared_schema(table).fields])
