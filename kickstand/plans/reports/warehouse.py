"""End-to-end pipelines that create, load, update and analyse the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE
from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.plans.changes.change_log import (
    merge_rental_changes,
    stage_validated_changes,
)
from kickstand.plans.changes.maintenance import purge_cancelled
from kickstand.plans.changes.revisions import publish_load
from kickstand.plans.loading.reload import (
    empty_star_schema,
    load_tables,
    stage_latest_valid_delivery,
)
from kickstand.plans.reports import catalog
from kickstand.plans.reports.exploration import FINAL_REPORT, write_analyses
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables


def warehouse_run(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the latest valid CSV delivery, write the 24 analyses and return the final report.

    The nine tables are published in one commit and the analyses in another. A failed stage raises
    and publishes nothing. A rerun resumes after a completed load, provided the delivery files are
    unchanged. If no delivery is valid, the stored tables are left unchanged and the result is
    empty. The warehouse is also registered in the session's catalog for SQL queries.
    """
    input_tables = open_tables(spark, source)
    store = Store(spark, out_dir)

    # The latest version has this marker only if a run stopped between its load and its analyses.
    resume_marker = {"loaded_from": input_tables.fingerprint("csv_lines")}
    version = store.version()
    if version.notes != resume_marker:
        staged = stage_latest_valid_delivery(store, input_tables["csv_lines"])
        missing_tables = {
            name: empty_table
            for name, empty_table in empty_star_schema().items()
            if name not in version.tables
        }
        metadata = resume_marker if "fact_rental" in staged else {}
        version = publish_load(store, missing_tables | staged, **metadata)

    catalog.create_catalog_objects(spark, store.root)
    results = write_analyses(Tables(spark, version.tables), store)
    report_df = results[FINAL_REPORT].read(spark).orderBy("line_no").drop("line_no")
    return report_df if version.notes == resume_marker else report_df.limit(0)


def warehouse_lifecycle(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Run loads, merges and a purge, and return metrics for the catalog objects after each stage.

    The warehouse in ``out_dir`` is emptied and its twelve catalog objects are created once. The
    stages then load the latest valid delivery, load the source tables, merge the change log, purge
    cancelled bookings, and repeat the table load and the merge. A load discards all earlier merges
    and deletes, so the last two stages must produce the same metrics as the second and third.

    Data files are immutable, so the source tables are copied once for both loads, and the change
    log is validated once for both merges. Each metrics query is built right after its stage, which
    pins it to that snapshot's files. The six queries are collected in one action so that Spark can
    reuse scans and joins of files shared between stages.
    """
    input_tables, store = open_tables(spark, source), Store(spark, out_dir)
    publish_load(store, empty_star_schema())
    catalog.create_catalog_objects(spark, store.root)
    loaded_tables, validated_changes = None, None

    def load_delivery() -> None:
        publish_load(
            store, stage_latest_valid_delivery(store, input_tables["csv_lines"])
        )

    def overwrite_tables() -> None:
        nonlocal loaded_tables
        loaded_tables = load_tables(
            spark, loaded_tables or input_tables, store.root, check=False
        )

    def merge_changes() -> None:
        nonlocal validated_changes
        current_tables = open_tables(spark, store.root).replace(
            rental_changes=input_tables["rental_changes"]
        )
        validated_changes = validated_changes or stage_validated_changes(
            store, current_tables
        )
        merge_rental_changes(spark, current_tables, store.root, validated_changes)

    def purge() -> None:
        purge_cancelled(spark, store.root, store.root)

    stages = {
        "delivery": load_delivery,
        "replace": overwrite_tables,
        "merge": merge_changes,
        "purge": purge,
        "reload": overwrite_tables,
        "remerge": merge_changes,
    }
    stage_metrics = []
    for stage_no, (name, run_stage) in enumerate(stages.items(), 1):
        run_stage()
        metrics_df = catalog.probe_names(spark).drop("object_kind")
        stage_metrics.append(
            metrics_df.selectExpr(f"{stage_no} AS stage_no", f"'{name}' AS stage", "*")
        )
    metric_rows = union_all(stage_metrics).collect()
    columns_ddl = "stage_no int, stage string, object_name string, row_count bigint"
    return create_small_dataframe(
        spark, metric_rows, f"{columns_ddl}, net_eur {MONEY_TOTAL_TYPE}"
    )
