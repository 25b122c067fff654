"""Publish loaded and updated tables as versions that drop stale state and can be rolled back."""

from __future__ import annotations

from collections.abc import Mapping

from kickstand.sources.clustering import stage_bookings, get_clustering_columns
from kickstand.sources.store import Store, Version
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Tables

# State derived from the change log. It is valid only for one lineage of the fact table.
CHANGE_HISTORY_TABLES = (
    "merged_changes",
    "unsound_changes",
    "summarised_changes",
    "summary_totals",
    "rental_summary",
)


def publish_load(
    store: Store, loaded_tables: Mapping[str, Stored], **notes: int | str
) -> Version:
    """Publish tables that are not derived from the currently stored ones.

    Loading bookings resets the change history. They are clustered if the previous ones were.
    """
    bookings = loaded_tables.get("fact_rental")
    if bookings is None:
        return store.publish(loaded_tables, **notes)
    if not bookings.order and (clustering_columns := get_clustering_columns(store)):
        bookings = stage_bookings(store, bookings.read(store.spark), clustering_columns)
    return store.publish(
        {**loaded_tables, "fact_rental": bookings}, drop=CHANGE_HISTORY_TABLES, **notes
    )


def publish_revision(
    store: Store,
    base_tables: Tables,
    updated_tables: Mapping[str, Stored],
    **notes: int | str,
) -> None:
    """Publish ``updated_tables`` as the next version after the ``base_tables`` they derive from.

    If the store lacks any table being updated, the missing base tables are first published as a
    separate version, referencing their existing files where possible. The store is then a
    complete warehouse: later jobs can use it as their source, and ``Store.restore`` rolls back
    the change. Bookings derived from a source other than the store are published as a load.
    """
    current_tables = store.version().tables
    missing_tables = {
        name: base_tables.stored(name)
        for name in base_tables
        if name not in current_tables
    }
    if missing_updated_names := missing_tables.keys() & updated_tables.keys():
        for name in missing_updated_names:
            missing_tables[name] = missing_tables[name] or store.stage(
                name, base_tables[name]
            )
        current_tables = store.publish(
            {
                name: stored_table
                for name, stored_table in missing_tables.items()
                if stored_table
            }
        ).tables
    if (
        "fact_rental" in updated_tables
        and base_tables.stored("fact_rental") != current_tables["fact_rental"]
    ):
        publish_load(store, updated_tables, **notes)
    else:
        store.publish(updated_tables, **notes)
