"""Data quality checks for snapshot and change log issues that would make the reports inaccurate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    min_by,
    sha2,
    struct,
    substring,
    when,
)

from exportlake.functions import images, keys, times
from exportlake.functions.json_text import to_json_with_nulls
from exportlake.functions.lines import line_amount, total_or_zero
from exportlake.operators import changes, entities, history, joins, ordered, reports
from exportlake.operators.entities import Entities, is_entity_type
from exportlake.staging import stage, stage_if_large
from exportlake.tables import (
    CUSTOMER,
    CUSTOMER_ORDER,
    ITEM,
    ORDER,
    ORDER_ITEM,
    KeyValueTable,
)


def find_integrity_violations(df: DataFrame) -> DataFrame:
    """Return the integrity violations in an order table snapshot, one row per key and `problem`."""
    is_known = entities.is_known_entity()
    is_valid_key = (col("pk") == keys.partition_key()) & (col("sk") == keys.sort_key())
    is_valid_amount = (col("price") >= 0) & (col("quantity") >= 1)
    is_missing_order_id = col("order_id").isNull()
    row_checks = {
        "unknown_entity": ~is_known,
        "key_mismatch": is_known & ~is_valid_key.eqNullSafe(True),
        "bad_date": is_known & times.parse_day(col("date_text")).isNull(),
        "bad_amount": is_entity_type(ORDER_ITEM) & ~is_valid_amount.eqNullSafe(True),
        "orphan_line": is_entity_type(ORDER_ITEM) & is_missing_order_id,
        "empty_order": is_entity_type(ORDER) & is_missing_order_id,
        "missing_customer": is_entity_type(ORDER) & col("customer_id").isNull(),
    }
    row_violations = array(
        *(when(condition, problem) for problem, condition in row_checks.items())
    )

    customer_count, order_count, line_count = (
        count_if(is_entity_type(entity)) for entity in (CUSTOMER, ORDER, ORDER_ITEM)
    )
    order_id_checks = {
        (ORDER_ITEM, "orphan_line"): order_count == 0,
        (ORDER, "empty_order"): line_count == 0,
        (ORDER, "repeated_id"): order_count > 1,
    }
    customer_id_checks = {
        (ORDER, "missing_customer"): customer_count == 0,
        (CUSTOMER, "repeated_id"): customer_count > 1,
    }
    return (
        df.select("pk", "sk", explode(row_violations).alias("problem"))
        .filter("problem IS NOT NULL")
        .unionByName(_find_violations_by_id(df, "order_id", order_id_checks))
        .unionByName(_find_violations_by_id(df, "customer_id", customer_id_checks))
    )


def find_duplicate_orders(df: DataFrame) -> DataFrame:
    """Return orders with the same customer, date text and basket as an order with a smaller id.

    Baskets are compared only for orders that share their customer and date text with another order.
    """
    match_columns = ["customer_id", "date_text"]
    order_rows = (
        df.filter(is_entity_type(ORDER)).select(*match_columns, "order_id").dropna()
    )
    duplicate_keys = stage_if_large(
        order_rows.groupBy(*match_columns).count().filter("count > 1")
    )
    candidates = stage_if_large(
        joins.lookup_join(
            order_rows, duplicate_keys, match_columns, "left_semi"
        ).distinct()
    )

    baskets = _compute_basket_digests(
        joins.bloom_prefilter(entities.lines(df), candidates.select("order_id"))
    )
    candidate_baskets = stage(joins.lookup_join(candidates, baskets, ["order_id"]))
    originals = candidate_baskets.groupBy(*match_columns, "basket").agg(
        F.min("order_id").alias("kept_order_id")
    )
    return (
        joins.lookup_join(candidate_baskets, originals, [*match_columns, "basket"])
        .filter("order_id != kept_order_id")
        .select(*match_columns, "order_id", "kept_order_id", "total")
    )


def find_change_log_gaps(
    base: DataFrame, log: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Return changes whose old image differs from the state given by the snapshot and earlier exports.

    Export runs on the same day overlap, so only the latest change per key and day is checked.
    """
    key_columns = table.key_columns
    write_date = times.utc_day(col("write_time")).alias("write_date")
    daily_changes = changes.latest(log, [*key_columns, write_date], "old_image")
    base_changes = changes.snapshot_as_changes(
        joins.bloom_prefilter(base, log.select(*key_columns)), table
    )
    problem = (
        when(col("expected").isNull(), "missed_insert")
        .when(~images.has_old(), "missed_delete")
        .otherwise("missed_update")
    )
    key_window = Window.partitionBy(*key_columns).orderBy("write_time")
    return (
        daily_changes.unionByName(base_changes, allowMissingColumns=True)
        .withColumn("expected", lag("new_image").over(key_window))
        .filter("write_time IS NOT NULL AND old_image IS DISTINCT FROM expected")
        .select("export_id", *key_columns, "write_time", problem.alias("problem"))
    )


def find_snapshot_mismatches(
    base: DataFrame, log: DataFrame, snapshots: DataFrame, table: KeyValueTable
) -> DataFrame:
    """Return keys for which base plus log (`rebuilt`) differs from a later full export (`snapshot`)."""
    rebuilt = history.get_states_before(
        base, log, table, history.export_times(snapshots)
    )
    problem = when(images.is_insert(), "missing").when(images.is_delete(), "extra")
    return (
        history.diff_snapshots(rebuilt, snapshots, table)
        .withColumn("problem", problem.otherwise("different"))
        .withColumnsRenamed({"old_image": "rebuilt", "new_image": "snapshot"})
    )


def compute_earnings_drift(base: DataFrame, log: DataFrame) -> DataFrame:
    """Return the daily earnings `reported` from the log alone, the `actual` earnings and their `drift`."""
    reported = reports.daily_earnings(Entities.of_log(log))
    actual = reports.daily_earnings(
        Entities.of_table(changes.merge_changes(log, CUSTOMER_ORDER, base))
    )
    return (
        reported.withColumnRenamed("total", "reported")
        .join(actual.withColumnRenamed("total", "actual"), "order_date", "full")
        .withColumns(
            {column: total_or_zero(col(column)) for column in ("reported", "actual")}
        )
        .withColumn("drift", total_or_zero(col("reported") - col("actual")))
    )


def find_late_orders(log: DataFrame, export_runs: DataFrame) -> DataFrame:
    """Return late-arriving orders: those first exported after their order date, which daily reports miss."""
    image = col("new_image")
    is_new_order = images.is_insert() & (image.entity_type == ORDER)
    export_info = struct(
        "run_time",
        "export_id",
        image.order_id.alias("order_id"),
        when(is_new_order, times.parse_day(image.date_text)).alias("order_date"),
    )
    exported_changes = log.select("pk", "sk", "export_id", "new_image", "old_image")
    return (
        joins.lookup_join(
            exported_changes, export_runs.select("export_id", "run_time"), ["export_id"]
        )
        .groupBy("pk", "sk")
        .agg(F.min(export_info).alias("first"))
        .withColumn("export_date", times.utc_day(col("first.run_time")))
        .select(
            "pk",
            "sk",
            "first.order_id",
            "first.export_id",
            "first.order_date",
            "export_date",
        )
        .withColumn("days_late", datediff("export_date", "order_date"))
        .filter("days_late > 0")
    )


def compare_line_prices(
    order_log: DataFrame, catalog: DataFrame, item_log: DataFrame
) -> DataFrame:
    """Compare each inserted line's price with the item's exported `list_price` as of the order time."""
    image = col("new_image")
    line = struct(
        image.item_id.alias("item_id"),
        times.parse_timestamp(image.date_text).alias("order_time"),
        image.price.alias("line_price"),
    )
    line_changes = order_log.filter(image.entity_type == ORDER_ITEM)
    hot_item_keys = joins.HotKeys(line_changes.select("new_image.item_id"), ["item_id"])
    new_lines = (
        line_changes.filter(images.is_insert() & line.order_time.isNotNull())
        .groupBy("pk", "sk")
        .agg(min_by(line, images.change_sort_key()).alias("line"))
        .select("pk", "sk", "line.*")
    )
    price_history = history.build_timeline(catalog, item_log, ITEM).select(
        "item_id", "write_time", images.has_new().alias("exists"), "new_image.price"
    )
    line_price = col("line_price")
    list_price = col("state.price")
    status = (
        when(~col("state.exists").eqNullSafe(True), "no_item")
        .when(line_price == list_price, "equal")
        .when(line_price > list_price, "above")
        .when(line_price < list_price, "below")
        .otherwise("no_price")
    )
    priced_lines = ordered.as_of(
        new_lines, "order_time", price_history, "write_time", hot_item_keys
    )
    return priced_lines.select(
        *new_lines.columns, list_price.alias("list_price"), status.alias("status")
    )


def _find_violations_by_id(
    df: DataFrame, id_column: str, checks: dict[tuple[str, str], Column]
) -> DataFrame:
    """Return the rows that fail an aggregate check over all rows with the same id.

    `checks` maps (entity type, problem) to an aggregate condition. Only the failing ids are
    joined back. There are usually few of them, in which case the join does not shuffle the rows.
    """
    violation_exprs = [
        when(
            condition,
            struct(lit(entity).alias("entity_type"), lit(problem).alias("problem")),
        )
        for (entity, problem), condition in checks.items()
    ]
    rows_with_id = df.filter(col(id_column).isNotNull()).select(
        "pk", "sk", "entity_type", id_column
    )
    failing_ids = (
        rows_with_id.groupBy(id_column)
        .agg(array(*violation_exprs).alias("faults"))
        .select(id_column, inline("faults"))
        .filter("problem IS NOT NULL")
    )
    violations = joins.lookup_join(
        rows_with_id, stage_if_large(failing_ids), [id_column, "entity_type"]
    )
    return violations.select("pk", "sk", "problem")


def _compute_basket_digests(lines: DataFrame) -> DataFrame:
    """Return each order id's `total` and a `basket` digest that is equal for equal multisets of lines.

    The digest combines the line count with sums over 180 bits of each line's SHA-256 hash. Sums are
    order-independent and partially aggregated before the shuffle, so no basket is ever collected.
    """
    digest = sha2(to_json_with_nulls(struct("item_id", "price", "quantity")), 256)
    digest_parts = [
        conv(substring("digest", start, 15), 16, 10).cast("decimal(19,0)")
        for start in (1, 16, 31)
    ]
    return (
        lines.withColumn("digest", digest)
        .groupBy("order_id")
        .agg(
            concat_ws(" ", count("*"), *map(F.sum, digest_parts)).alias("basket"),
            F.sum(line_amount()).alias("total"),
        )
    )
