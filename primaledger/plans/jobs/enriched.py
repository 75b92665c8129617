"""The enriched job: clean CSV exports strictly, add date features, report and register a view."""

from pyspark.sql import DataFrame, SparkSession

from primaledger.operators.cleaning import clean_enriched
from primaledger.operators.naming import (
    DEFAULT_COLUMN_MAPPING,
    ColumnMapping,
    to_external_names,
    to_internal_names,
)
from primaledger.operators.summaries import share_by
from primaledger.plans.jobs.exports import export_monthly_summary, write_by_quarter
from primaledger.plans.jobs.result import JobResult
from primaledger.plans.reports.clients import get_top_clients
from primaledger.session import SMALL_FILES_CONFIG, defaults
from primaledger.sources.csv import read_by_position
from primaledger.sources.tables import read_ledger, restore_export_archive
from primaledger.sources.views import Preview, preview_all, register_view
from primaledger.workspace import new_working_folder

DEFAULT_VIEW = "income_records"

_ADVISOR_QUARTERS_SQL = f"""
    SELECT advisor, quarter,
           count(*) AS n,
           count(DISTINCT client) AS n_clients,
           round(sum(amount), 2) AS total,
           avg(days_to_register) AS mean_days
    FROM {DEFAULT_VIEW}
    GROUP BY advisor, quarter
"""


def run_enriched(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    view: str = DEFAULT_VIEW,
    cache: bool = True,
    names: ColumnMapping = DEFAULT_COLUMN_MAPPING,
    share_names: ColumnMapping = DEFAULT_COLUMN_MAPPING,
) -> JobResult:
    """Overwrite `<output_dir>/records` (Parquet by quarter) and `monthly_summary` (CSV).

    Shows three reports and registers the output table in the session as `view`. Disable `cache` if
    no SQL queries follow or the table is far larger than the cluster's memory. The `names` column
    mapping applies to both outputs and the view; `share_names` applies to the payment share preview.
    """
    cleaned = clean_enriched(read_by_position(spark, input_dir))
    with defaults(spark, SMALL_FILES_CONFIG):
        output_table = write_by_quarter(cleaned, f"{output_dir}/records", names)
    register_view(output_table, view, cache=cache)

    records = to_internal_names(output_table, names)
    reports = {
        "months": export_monthly_summary(
            records, f"{output_dir}/monthly_summary", names
        ),
        "top_clients": get_top_clients(records),
        "payment_shares": share_by(records, ["payment_method"]),
    }
    shares = to_external_names(reports["payment_shares"], share_names)
    previews = [
        Preview("Monthly summary", to_external_names(reports["months"], names)),
        Preview(
            "Clients with the highest total",
            to_external_names(reports["top_clients"], names),
        ),
        Preview("Share of each payment method", shares),
    ]
    preview_all(spark, previews)
    return JobResult(records, reports)


def query_cached_view(
    records: DataFrame, query: str, view: str = DEFAULT_VIEW
) -> DataFrame:
    """Cache `records` as `view` and run a SQL query. The view stays registered for reuse."""
    register_view(records, view, cache=True)
    return records.sparkSession.sql(query)


def enriched_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enriched job on the archived exports and return its output table."""
    input_dir = restore_export_archive(spark, data_dir)
    output_dir = new_working_folder(spark, "enriched")
    return run_enriched(spark, input_dir, output_dir).records


def sql_cached_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the cached ledger for counts, total amount and mean lag per advisor and quarter."""
    return query_cached_view(
        clean_enriched(read_ledger(spark, data_dir)), _ADVISOR_QUARTERS_SQL
    )
