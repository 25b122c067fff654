"""Batch jobs over the booking change log, which can contain late, duplicate and invalid records."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators import ordered
from kickstand.operators.changes import (
    CHANGE_ORDER,
    validate_change_log,
    filter_unapplied_changes,
)
from kickstand.operators.edits import upsert
from kickstand.operators.groups import get_latest_records
from kickstand.operators.joins import bloom_anti_join
from kickstand.plans.analyses import views
from kickstand.plans.changes.revisions import publish_revision
from kickstand.schema import RENTAL
from kickstand.sources.clustering import stage_bookings, get_clustering_columns
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, Tables, open_tables

# The tables and booking columns that the summary depends on.
SUMMARY_TABLES = ("fact_rental", "dim_branch", "dim_province", "dim_calendar")
SUMMARY_INPUTS = [
    "rental_id",
    "branch_pickup_id",
    "booking_date_key",
    "status",
    "rental_days",
    "subtotal",
    "discount_amount",
    "total_amount",
    "damage_fee",
    "traffic_fines",
]


@dataclass(frozen=True)
class _ChangeLedger:
    """The latest valid change for each booking.

    ``earlier`` holds changes from previous runs, ``fresh`` holds those not yet applied, and
    ``staged`` holds the result of upserting ``fresh`` into ``earlier``.
    """

    earlier: DataFrame | None
    fresh: DataFrame
    staged: Stored


def _stage_ledger(
    store: Store, table_name: str, valid_changes: DataFrame
) -> _ChangeLedger:
    previous_changes = (
        store.read(table_name) if table_name in store.version().tables else None
    )
    staged = store.stage(
        table_name,
        filter_unapplied_changes(
            get_latest_records(valid_changes, "rental_id", CHANGE_ORDER),
            previous_changes,
        ),
    )
    new_changes = staged.read(store.spark)
    if previous_changes is not None:
        staged = store.stage(
            table_name, upsert(previous_changes, new_changes, "rental_id")
        )
    return _ChangeLedger(previous_changes, new_changes, staged)


@dataclass(frozen=True)
class ValidatedChanges:
    """A log's latest valid changes and quarantined changes, staged on the base ledger ``follow``."""

    ledger: _ChangeLedger
    quarantine: Stored
    follow: Stored | None


def stage_validated_changes(store: Store, tables: Tables) -> ValidatedChanges:
    """Validate and stage the change log for a merge into ``store``, without reading the bookings."""
    validated = validate_change_log(tables)
    valid_changes = validated.where("is_sound").select(
        "op", *CHANGE_ORDER, *RENTAL.columns
    )
    ledger = _stage_ledger(store, "merged_changes", valid_changes)
    invalid_changes = validated.where("NOT is_sound").drop("is_sound")
    if ledger.earlier is not None:
        invalid_changes = invalid_changes.unionByName(store.read("unsound_changes"))
    quarantine = store.stage("unsound_changes", invalid_changes.distinct())
    return ValidatedChanges(
        ledger, quarantine, store.version().tables.get("merged_changes")
    )


def merge_rental_changes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    verdicts: ValidatedChanges | None = None,
) -> DataFrame:
    """Merge the change log into the fact table and return it with each row's ``last_change_id``.

    Each booking's latest valid change deletes, replaces or inserts it. Invalid changes are
    quarantined in ``unsound_changes`` with their rule violations. Later runs into the same
    ``out_dir`` continue from the merged fact table, so the log can arrive in any number of
    batches, out of order, or more than once. A load into that directory clears the merge history,
    and the next run starts from the source again.

    Pass ``verdicts`` staged from the same log and dimensions to skip revalidation. They are
    reused only if the directory's merge history is unchanged since they were staged.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    if verdicts is None or verdicts.follow != store.version().tables.get(
        "merged_changes"
    ):
        verdicts = stage_validated_changes(store, tables)
    ledger = verdicts.ledger
    is_first_run = ledger.earlier is None

    updated_tables = {
        "merged_changes": ledger.staged,
        "unsound_changes": verdicts.quarantine,
    }
    if is_first_run or not ledger.fresh.isEmpty():
        bookings = tables["fact_rental"] if is_first_run else store.read("fact_rental")
        unchanged = bloom_anti_join(bookings, ledger.fresh, "rental_id")
        upserts = ledger.fresh.where("op <> 'delete'").selectExpr(
            *RENTAL.columns, "change_id AS last_change_id"
        )
        merged = unchanged.unionByName(upserts, allowMissingColumns=True)
        updated_tables["fact_rental"] = stage_bookings(
            store, merged, get_clustering_columns(store)
        )
    if is_first_run:
        publish_revision(store, tables, updated_tables)
    else:
        store.publish(updated_tables)
    return store.read("fact_rental")


def summary_refresh(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored province-by-month summary from the change log.

    The first run stores the summary of the fact table as ``rental_summary``. After that, only
    changed bookings are aggregated: their previous contributions are subtracted and their current
    ones added. This also corrects past months and drops groups with no remaining bookings.

    Later runs into the same ``out_dir`` apply further changes. If the fact table or a dimension
    of the summary has changed in the meantime, the summary is recomputed and all changes so far
    are reapplied. Changes already merged into the fact table are skipped, so a booking purged
    after its merge does not reappear.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    bookings = tables["fact_rental"].select(SUMMARY_INPUTS)
    input_fingerprint = tables.fingerprint(*SUMMARY_TABLES)
    stored_totals = store.version().tables.get("summary_totals")
    is_current = (
        stored_totals is not None and stored_totals.made_from == input_fingerprint
    )

    validated = validate_change_log(tables)
    valid_changes = validated.where("is_sound").select(
        "op", *CHANGE_ORDER, *SUMMARY_INPUTS
    )
    ledger = _stage_ledger(store, "summarised_changes", valid_changes)

    def select_upserts(changes: DataFrame) -> DataFrame:
        return changes.where("op <> 'delete'").select(SUMMARY_INPUTS)

    merged_changes = tables.get("merged_changes")
    pending_changes = filter_unapplied_changes(
        ledger.fresh if is_current else ledger.staged.read(spark), merged_changes
    )
    if not is_current:
        baseline_tables = _stage_summary(
            store, views.compute_summary_totals(bookings, tables), input_fingerprint
        )
        stored_totals = baseline_tables["summary_totals"]
        # Once changes have been summarized, readers must never see a summary without them.
        if ledger.earlier is None:
            store.publish(baseline_tables)
    elif ledger.earlier is not None:
        summarized_changes = filter_unapplied_changes(ledger.earlier, merged_changes)
        bookings = bookings.join(summarized_changes, "rental_id", "left_anti").union(
            select_upserts(summarized_changes)
        )
    retractions = bookings.join(pending_changes, "rental_id", "left_semi").withColumn(
        "sign", F.lit(-1)
    )
    additions = select_upserts(pending_changes).withColumn("sign", F.lit(1))
    totals_by_sign = views.compute_summary_totals(
        retractions.union(additions), tables, also_by=["sign"]
    )
    deltas = totals_by_sign.selectExpr(
        *views.SUMMARY_KEY,
        *[
            f"sign * {name} AS {name}"
            for name in views.SUMMARY_COUNTS + views.SUMMARY_AMOUNTS
        ],
    )
    totals = views.merge_summary_totals(stored_totals.read(spark).unionByName(deltas))
    refreshed_tables = _stage_summary(
        store, totals.where("total_bookings > 0"), input_fingerprint
    )
    store.publish({**refreshed_tables, "summarised_changes": ledger.staged})
    return store.read("rental_summary")


def _stage_summary(
    store: Store, totals: DataFrame, input_fingerprint: str
) -> dict[str, Stored]:
    """Stage one set of files as two tables: the summary, and additive totals for the next run."""
    staged = store.stage(
        "rental_summary", views.finalize_summary(totals, "rental_days")
    )
    summary_columns = [name for name in staged.types if name != "rental_days"]
    return {
        "rental_summary": staged.select(summary_columns),
        "summary_totals": replace(
            staged.select(totals.columns), made_from=input_fingerprint
        ),
    }


def booking_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each booking's status history from the change log as validity periods.

    A period is a run of consecutive changes with the same status, or ``deleted``. It ends when
    the next period starts; the last has a null ``valid_to``. Changes are not validated.
    """
    states = (
        open_tables(spark, source)["rental_changes"]
        .selectExpr(
            "rental_id", *CHANGE_ORDER, "IF(op = 'delete', 'deleted', status) AS state"
        )
        .where("state IS NOT NULL")
        .distinct()
    )
    changes = ordered.range_partition(states, ["rental_id"], CHANGE_ORDER).scan(
        change_no=ordered.row_number(),
        first_seen=ordered.running_min("changed_at"),
        next_state=ordered.lead_value("state"),
        valid_to=ordered.lead_value("changed_at"),
    )
    # Keep only the last change of each period.
    periods = changes.where("next_state IS DISTINCT FROM state").scan(
        period_no=ordered.row_number(),
        earlier_end=ordered.lag_value("valid_to"),
        earlier_changes=ordered.lag_value("change_no"),
    )
    return periods.rows.selectExpr(
        "rental_id",
        "period_no",
        "state",
        "coalesce(earlier_end, first_seen) AS valid_from",
        "valid_to",
        "change_no - coalesce(earlier_changes, 0) AS changes",
    )
