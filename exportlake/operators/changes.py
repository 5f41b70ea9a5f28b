"""Operations on change data capture (CDC) logs.

A log has the key columns, `export_id`, `write_time`, `old_image` and `new_image`. Rows may be
duplicated or out of order. Changes are reduced per key with partial aggregation before the
shuffle, so a hot key does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from exportlake import sizing
from exportlake.functions import images, keys
from exportlake.operators import entities, joins, writes
from exportlake.staging import scratch_folder, stage, stage_if_large
from exportlake.tables import CUSTOMER, CUSTOMER_ORDER, ORDER, KeyValueTable


def latest(changes: DataFrame, per: Sequence[str | Column], *values: str) -> DataFrame:
    """Return `write_time`, `export_id`, `new_image` and any extra `values` from each group's latest change."""
    columns = ["write_time", "export_id", "new_image", *values]
    grouped = changes.groupBy(*per).agg(
        max_by(struct(*columns), images.change_sort_key()).alias("latest")
    )
    group_columns = grouped.columns[:-1]
    return grouped.select(
        *group_columns,
        *(f"latest.{name}" for name in columns if name not in group_columns),
    )


def snapshot_as_changes(snapshot: DataFrame, table: KeyValueTable) -> DataFrame:
    """Convert snapshot rows to changes with null `write_time` and `export_id`, which sort before real changes."""
    return snapshot.select(
        *table.key_columns,
        lit(None).cast("timestamp").alias("write_time"),
        lit(None).cast("string").alias("export_id"),
        struct(*table.image_columns).alias("new_image"),
    )


def get_live_rows(latest_changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Flatten one change per key into rows with `changed_at`, dropping deleted keys."""
    changed_at = col("write_time").alias("changed_at")
    return latest_changes.filter(images.has_new()).select(
        *table.key_columns, "new_image.*", changed_at
    )


def to_signed_images(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each change whose images differ, giving the new image `sign` 1 and the old image -1."""
    signed_images = [
        struct(col(image_column).alias("image"), lit(sign).alias("sign"))
        for image_column, sign in (("new_image", 1), ("old_image", -1))
    ]
    return (
        changes.filter("old_image IS DISTINCT FROM new_image")
        .select(*extra_columns, inline(array(*signed_images)))
        .filter("image IS NOT NULL")
        .select(*extra_columns, "image.*", "sign")
    )


def merge_changes(
    changes: DataFrame,
    table: KeyValueTable,
    base: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Return the table after applying all `changes`, with `changed_at` (null for rows taken from `base`).

    The latest change per key wins. The base is only filtered, never grouped or sorted. If the
    result will be `reused`, the net changes are staged so that the log is aggregated only once.
    """
    latest_changes = latest(changes, table.key_columns)
    if reused:
        changes = latest_changes = stage(latest_changes)
    upserts = get_live_rows(latest_changes, table)
    if base is None:
        return upserts
    base_rows = base.select(*table.key_columns, *table.image_columns)
    unchanged_rows = joins.anti_join(
        base_rows, changes.select(*table.key_columns), unique=True
    )
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)


def merge_changes_for_day(changes: DataFrame, base: DataFrame, day: date) -> DataFrame:
    """Return rows of the merged order table, including at least those that the reports for `day` need.

    An order can fall on `day` only if one of its versions has that date. Only keys that ever had the
    id of such an order or of its customer are merged, and only once. Apart from the scan for that day's
    orders, the base is scanned once, and rows for other days are filtered out as they are read.
    """
    log_rows = changes.select("pk", "sk", "new_image.*")
    versions = base.unionByName(log_rows)
    if sizing.is_small(versions):
        return merge_changes(changes, CUSTOMER_ORDER, base, reused=True)

    entity_id = (
        when(entities.is_entity_type(CUSTOMER), col("customer_id"))
        .otherwise(col("order_id"))
        .alias("id")
    )
    with scratch_folder(base.sparkSession) as scratch:
        ids = entities.orders(versions, day=day).select(
            explode(array("order_id", "customer_id")).alias("id")
        )
        ids = stage(ids.dropna().distinct(), scratch)
        matched_base = stage(
            joins.semi_join(base.select("*", entity_id), ids).drop("id"), scratch
        )
        log_keys = joins.semi_join(log_rows.select("pk", "sk", entity_id), ids).drop(
            "id"
        )
        merge_keys = stage(log_keys.union(matched_base.select("pk", "sk")), scratch)
        matched_changes = stage(
            joins.semi_join(changes.drop("old_image"), merge_keys), scratch
        )
        return stage(merge_changes(matched_changes, CUSTOMER_ORDER, matched_base))


def build_rollback_writes(
    changes: DataFrame, table: KeyValueTable, base: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the minimal writes that roll the table back from its state after all `changes` to time `as_of`.

    `op` is a put of the row as it was then, or a delete of a key that did not exist then. Old images
    are not used, because in a log with gaps they may reflect a state later than `as_of`.
    """
    key_columns = table.key_columns
    is_rolled_back = col("write_time") > as_of
    states = snapshot_as_changes(base, table).unionByName(changes.drop("old_image"))
    as_of_sort_key = when(~is_rolled_back.eqNullSafe(True), images.change_sort_key())
    op = when(col("wanted").isNull(), writes.DELETE).otherwise(writes.PUT)
    return (
        joins.bloom_prefilter(
            states, changes.filter(is_rolled_back).select(*key_columns)
        )
        .groupBy(*key_columns)
        .agg(
            max_by("new_image", as_of_sort_key).alias("wanted"),
            max_by("new_image", images.change_sort_key()).alias("current"),
        )
        .filter("wanted IS DISTINCT FROM current")
        .select(op.alias("op"), *key_columns, "wanted.*")
    )


def count_live_keys(
    changes: DataFrame, table: KeyValueTable, base: DataFrame
) -> DataFrame:
    """Count the keys that exist after all changes, with the base (`total_items`) and without it (`log_items`)."""
    log_keys = changes.select(
        *table.key_columns, "write_time", "export_id", images.has_new().alias("exists")
    )
    base_keys = base.select(*table.key_columns, lit(True).alias("exists"))
    latest_state = F.max(struct("write_time", "export_id", "exists")).alias("last")
    return (
        log_keys.unionByName(base_keys, allowMissingColumns=True)
        .groupBy(*table.key_columns)
        .agg(latest_state)
        .filter("last.exists")
        .agg(
            count("*").alias("total_items"), count("last.export_id").alias("log_items")
        )
    )


def get_inserted_rows(changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Return the flattened new image of every insert (a change with a new image but no old image)."""
    return changes.filter(images.is_insert()).select(*table.key_columns, "new_image.*")


def get_inserted_rows_from_records(
    records: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Like `get_inserted_rows`, but for `Record` envelopes, where each image includes its own key.

    A record is an insert if its new image has a key that its old image does not have.
    """
    new_key = [col(f"Record.NewImage.{part.stored}") for part in table.key]
    old_key = [col(f"Record.OldImage.{part.stored}") for part in table.key]
    is_insert = new_key[0].isNotNull() & (struct(*new_key) != struct(*old_key))
    fields = (
        col(f"Record.NewImage.{field.stored}").alias(field.column)
        for field in table.declared
    )
    return records.filter(is_insert).select(*fields)


def compact(changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Compact the log to one net change per key, from its first old image to its last new image.

    A key inserted and then deleted is kept as `transient`: the log has gaps, so it may still delete a row.
    """
    first_change = min_by(struct("old_image"), images.change_sort_key())
    last_change = max_by(struct("write_time", "new_image"), images.change_sort_key())
    export_count = size(collect_set("export_id")).cast("long")
    net_changes = (
        changes.groupBy(*table.key_columns)
        .agg(
            first_change.alias("first"),
            last_change.alias("last"),
            export_count.alias("exports"),
        )
        .select(*table.key_columns, "exports", "first.*", "last.*")
    )
    change_type = coalesce(images.get_change_type(), lit("transient")).alias("kind")
    return net_changes.select(
        *table.key_columns,
        "write_time",
        change_type,
        "exports",
        "new_image",
        "old_image",
    )


def count_changes_by_kind(changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Count each export's changes by type, reporting duplicate rows separately as `repeats`."""
    is_noop_update = images.is_update() & (col("old_image") == col("new_image"))
    change_counts = changes.groupBy(
        "export_id",
        *table.key_columns,
        images.get_change_type().alias("kind"),
        is_noop_update.alias("same"),
    ).count()
    change_type = col("kind")
    return change_counts.groupBy(lit(table.name).alias("table_name"), "export_id").agg(
        count_if(change_type == images.INSERT).alias("inserts"),
        count_if(change_type == images.UPDATE).alias("updates"),
        count_if(change_type == images.DELETE).alias("deletes"),
        count_if(change_type.isNull()).alias("imageless"),
        count_if("same").alias("unchanged"),
        F.sum(col("count") - 1).alias("repeats"),
    )


def get_updated_or_deleted_keys(changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Return the keys that were ever `updated` or `deleted`, with the time of the latest such change."""
    return (
        changes.filter(images.has_old())
        .groupBy(*table.key_columns)
        .agg(
            bool_or(images.has_new()).alias("updated"),
            bool_or(~images.has_new()).alias("deleted"),
            F.max("write_time").alias("last_time"),
        )
    )


def get_attribute_changes(changes: DataFrame, table: KeyValueTable) -> DataFrame:
    """Return one row per attribute changed by an update, with the old and new values as strings."""
    attributes = [
        struct(
            lit(name).alias("attribute"),
            "write_time",
            col(f"old_image.{name}").cast("string").alias("old_value"),
            col(f"new_image.{name}").cast("string").alias("new_value"),
        )
        for name in table.image_columns
    ]
    return (
        changes.filter(images.is_update())
        .select("export_id", *table.key_columns, inline(array(*attributes)))
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def purge_deleted_customers(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove customers deleted in the log from an order table snapshot, cascading to their orders and lines.

    Rows are matched on keys only. Lines are retained if their order also belongs to a remaining customer.
    """
    customer_changes = changes.filter(
        keys.has_entity_prefix("pk", CUSTOMER) & (col("pk") == col("sk"))
    )
    is_deleted = max_by(~images.has_new(), images.change_sort_key()).alias("deleted")
    deleted_customers = stage_if_large(
        customer_changes.groupBy("pk").agg(is_deleted).filter("deleted")
    )

    order_keys = snapshot.filter(
        keys.has_entity_prefix("pk", CUSTOMER) & keys.has_entity_prefix("sk", ORDER)
    ).select("pk", "sk")
    orphaned_orders = (
        joins.lookup_join(order_keys, deleted_customers, ["pk"], "left")
        .groupBy(col("sk").alias("pk"))
        .agg(bool_and(col("deleted").isNotNull()).alias("deleted"))
        .filter("deleted")
    )
    return joins.anti_join(
        snapshot,
        stage_if_large(deleted_customers.unionByName(orphaned_orders).select("pk")),
    )
