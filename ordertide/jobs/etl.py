"""ETL job: load a raw CSV export into the star schema, a clean CSV, and quarantine/audit tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.errors import SchemaError
from ordertide.functions.notations import STRICT_FORMATS, FormatPatterns
from ordertide.jobs.warehouse import FACT, read_star_schema, write_star_schema
from ordertide.operators import cleaning, quality
from ordertide.operators.cleaning import COPIES, FIRST_SEEN, CleaningResult
from ordertide.operators.features import add_features_with_eager_stats
from ordertide.operators.roles import Roles, is_amount
from ordertide.policy import DEFAULT_POLICY, Policy
from ordertide.session import run_concurrently
from ordertide.sources import files, order_export
from ordertide.sources.order_export import OrderExport
from ordertide.sources.scratch import Scratch, checkpoint_frame
from ordertide.sources.store import CSV, Table

CLEAN_ORDERS = "clean_orders"
REJECTED_LINES = "rejected_lines"
LOAD_AUDIT = "load_audit"

log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    source: str,
    warehouse: str,
    roles: Mapping[str, str] | None = None,
    multiline: bool = False,
    policy: Policy = DEFAULT_POLICY,
    notations: FormatPatterns = STRICT_FORMATS,
) -> DataFrame:
    """Load Latin-1 CSV files into the star schema, and return the load audit.

    All files must have the same header. Business columns are detected by name unless overridden
    in ``roles``. With ``multiline``, quoted fields may contain line breaks. The warehouse is not
    modified until all input has been read. The audit, which also counts dates that match no
    format in ``notations``, is written last and acts as the load's completion marker.
    """
    fingerprint = _load_fingerprint(spark, source, roles, multiline, policy, notations)
    export = OrderExport.from_csv_files(spark, source, is_amount, multiline, notations)
    audit_table = Table(spark, warehouse, LOAD_AUDIT)
    clean_table = Table(spark, warehouse, CLEAN_ORDERS, CSV)
    quarantine_table = Table(spark, warehouse, REJECTED_LINES)
    with Scratch(spark) as scratch:
        cleaned, rejected_df = _parse_and_clean(
            export, scratch, policy.max_rejected_pct
        )
        column_roles = Roles.detect(cleaned.rows.schema, **(roles or {}))
        if column_roles == Roles():
            raise SchemaError(f"no business column among {', '.join(export.columns)}")
        log.info("loading %s with %s", source, column_roles)
        enriched_df = add_features_with_eager_stats(
            cleaned.tracked, column_roles, policy
        )

        audit_table.withdraw()
        audit_df, *_ = run_concurrently(
            spark,
            [
                lambda: checkpoint_frame(
                    quality.build_load_audit(cleaned, column_roles, rejected_df, policy)
                ),
                lambda: write_star_schema(
                    enriched_df, column_roles, warehouse, FIRST_SEEN, label=fingerprint
                ),
                lambda: clean_table.replace(
                    cleaning.drop_tracking_columns(enriched_df)
                ),
                lambda: quarantine_table.replace(
                    export.with_file_positions(rejected_df)
                ),
            ],
        )
    dimensions = {
        name: df
        for name, df in read_star_schema(spark, warehouse).items()
        if name != FACT
    }
    audit_table.replace(
        quality.with_table_row_counts(audit_df, dimensions), fingerprint
    )
    return audit_table.read()


def is_loaded(
    spark: SparkSession,
    source: str,
    warehouse: str,
    roles: Mapping[str, str] | None = None,
    multiline: bool = False,
    policy: Policy = DEFAULT_POLICY,
    notations: FormatPatterns = STRICT_FORMATS,
) -> bool:
    """Check whether the fact table is a completed load of the current source files and options."""
    audit_labels, fact_labels = (
        Table(spark, warehouse, name).labels() for name in (LOAD_AUDIT, FACT)
    )
    options = (roles, multiline, policy, notations)
    return bool(audit_labels) and audit_labels == fact_labels == [
        _load_fingerprint(spark, source, *options)
    ]


def _parse_and_clean(
    export: OrderExport, scratch: Scratch, max_rejected_pct: float
) -> tuple[CleaningResult, DataFrame]:
    """Return the cleaned orders and rejected lines, using one scan of the input and one shuffle."""
    parsed_df = export.parsed(F.struct("file_name", "record_no").alias(FIRST_SEEN))
    deduped_df = cleaning.deduplicate_with_counts(parsed_df)
    staged_df = scratch.stage(
        cleaning.parse_dates_with_errors(deduped_df, export.notations)
    )
    order_export.require_shared_header(staged_df, F.col(FIRST_SEEN)["file_name"])
    if max_rejected_pct < 100:
        order_export.check_rejection_rate(staged_df, COPIES, max_rejected_pct)
    return cleaning.impute_and_clean_text(
        order_export.filter_accepted(staged_df)
    ), order_export.rejected(staged_df)


def _load_fingerprint(
    spark: SparkSession,
    source: str,
    roles: Mapping[str, str] | None,
    multiline: bool,
    policy: Policy,
    notations: FormatPatterns,
) -> str:
    """Return a fingerprint that identifies a load by its source files and options."""
    files.require_path(spark, source, "order export")
    options = {
        **(roles or {}),
        "multiline": multiline,
        "notations": notations.name,
        "late_after_days": policy.late_after_days,
        "tier_edge": policy.tier_edge,
    }
    settings = [f"{name}={value}" for name, value in sorted(options.items())]
    return " ".join([files.fingerprint(spark, source), *settings])
