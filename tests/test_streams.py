"""Streaming jobs produce the same result regardless of arrival order, batching, duplicates and restarts."""

import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from exportlake.queries import get_reference_sql, streams
from exportlake.sizing import BROADCAST_BYTES_SETTING, create_control_df
from exportlake.sources.datasets import SCHEMAS, load
from exportlake.sources.stored_table import StoredTable
from exportlake.streaming import monitors, replicas
from exportlake.streaming.state import (
    MAX_PUSHDOWN_SLOTS,
    DeduplicatedLog,
    KeyedLayeredState,
)
from exportlake.tables import CUSTOMER_ORDER
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_duckdb_query,
    measured_work,
    settings,
    stopping_before_move,
)

NUM_DELIVERIES = 4

JOBS = {
    "stream_current_state": (
        "order_changes",
        lambda spark, data_dir, location: replicas.TableReplica(
            load(spark, data_dir, "customer_order"),
            CUSTOMER_ORDER,
            location,
            merge_after=2,
        ),
    ),
    "stream_daily_earnings": (
        "order_changes",
        lambda spark, data_dir, location: replicas.DailyEarnings(
            load(spark, data_dir, "customer_order"), location, merge_after=2
        ),
    ),
    "stream_item_counts": (
        "item_changes",
        lambda spark, data_dir, location: replicas.ItemCounts(
            load(spark, data_dir, "item_catalog"), location, merge_after=2
        ),
    ),
    "stream_change_rates": (
        "order_changes",
        lambda spark, data_dir, location: monitors.ChangeRates(spark, location),
    ),
    "stream_match_order_lines": (
        "order_changes",
        lambda spark, data_dir, location: monitors.LineMatches(spark, location),
    ),
    "stream_price_alerts": (
        "item_changes",
        lambda spark, data_dir, location: monitors.PriceAlerts(spark, location),
    ),
    "stream_write_bursts": (
        "item_writes",
        lambda spark, data_dir, location: monitors.WriteBursts(
            spark, location, merge_after=2
        ),
    ),
}


def deliver_batches(spark, data_dir, dataset, input_dir: Path):
    """Write the dataset in shuffled, overlapping batches, yielding a streaming DataFrame after each."""
    table = pq.read_table(data_dir / f"{dataset}.parquet")
    indices = random.Random(3).sample(range(len(table)), len(table))
    input_dir.mkdir()
    for batch_id in range(NUM_DELIVERIES):
        pq.write_table(
            table.take(indices[batch_id::NUM_DELIVERIES] + indices[:9]),
            input_dir / f"{batch_id}.parquet",
        )
        yield spark.readStream.schema(SCHEMAS[dataset]).parquet(str(input_dir))


def run_with_crash_and_restart(job_factory, stream_df, commit_number):
    """Run a job, inject a failure before commit `commit_number` if it is reached, then restart the job."""
    job = job_factory()
    with stopping_before_move(commit_number):
        try:
            job.run(stream_df)
        except StreamingQueryException as error:
            assert "Stopped before" in str(error)
    return job_factory().run(stream_df)


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_reordering_and_restarts(
    spark, awkward_dir, tmp_path, location, name, large
):
    dataset, job_factory = JOBS[name]
    with settings(spark, LARGE_INPUT_CONF if large else {}):
        for batch_id, stream_df in enumerate(
            deliver_batches(spark, awkward_dir, dataset, tmp_path / "inbox")
        ):
            result_df = run_with_crash_and_restart(
                lambda: job_factory(spark, awkward_dir, location),
                stream_df,
                (batch_id + large) % 3 + 1,
            )
        assert_same_rows(
            result_df,
            run_duckdb_query(awkward_dir, get_reference_sql(name)).to_pylist(),
        )


def test_late_write_merges_two_bursts_without_rewriting_others(spark, location):
    midnight = datetime(2025, 3, 10, tzinfo=UTC)

    def prepare_writes(*minutes):
        rows = [
            (minute, midnight + timedelta(minutes=minute), "put", "pen", *[None] * 4)
            for minute in minutes
        ]
        return job.prepare(create_control_df(spark, rows, SCHEMAS["item_writes"]))

    job = monitors.WriteBursts(spark, location)
    job.process(prepare_writes(-9000, -40, -30, 30, 31), 0)
    assert [row.writes for row in job.result().collect()] == [2, 2]
    job.process(prepare_writes(0, 31), 1)
    assert [row.writes for row in job.result().collect()] == [5]
    added_df = (
        StoredTable(spark, f"{location}/bursts", by="level")
        .current()
        .additions()
        .read()
    )
    assert_same_rows(added_df.select("writes", "sign"), [(2, -1), (2, -1), (5, 1)])


def generate_rows(spark, start: int, end: int, day: int):
    """Generate synthetic rows usable as orders with their lines, items, change records for either, or writes."""
    column_exprs = {
        **dict.fromkeys(
            ("pk", "sk", "item_id", "customer_id", "email", "name", "item_name"),
            "string(id)",
        ),
        "order_id": "string(id div 4)",
        "entity_type": "if(id % 4 = 0, 'ORDER', 'ORDER_ITEM')",
        "date_text": f"'2025-03-0{day}T10:00:00.000Z'",
        "price": f"cast(if(id < 10, id, 50 + id % 1000 / 100 * {day % 2} + id div 2000) AS decimal(10,2))",
        "quantity": "cast(1 AS decimal(10,0))",
        "category": "'Books'",
        "op": "'put'",
        "export_id": f"'e{day}'",
        "write_id": f"id * 10 + {day}",
        "write_time": f"timestamp_seconds(1740000000 + id + {day} / 10)",
    }
    df = spark.range(start, end).withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    return df.withColumn("new_image", struct("*"))


@pytest.mark.parametrize(
    "name", ["stream_daily_earnings", "stream_item_counts", "stream_write_bursts"]
)
def test_batch_cost_does_not_scale_with_state_size(spark, tmp_path, name):
    def measure_batches(num_state_rows: int) -> list:
        state_df = generate_rows(spark, 0, num_state_rows, 1)
        state_path = str(tmp_path / str(num_state_rows))
        if name == "stream_write_bursts":
            job = monitors.WriteBursts(spark, state_path)
            first_batch_df = state_df
        else:
            job_class = (
                replicas.ItemCounts
                if name == "stream_item_counts"
                else replicas.DailyEarnings
            )
            job = job_class(state_df, state_path)
            first_batch_df = generate_rows(spark, 0, 0, 1)
        job.process(job.prepare(first_batch_df), 0)
        batch_metrics = []
        for batch_id, key_range in enumerate(
            [(100, 108), (200, 200 + 3 * MAX_PUSHDOWN_SLOTS)], start=1
        ):
            with measured_work(spark) as metrics:
                job.process(job.prepare(generate_rows(spark, *key_range, 2)), batch_id)
            batch_metrics.append(metrics)
        return batch_metrics

    with settings(spark, LARGE_INPUT_CONF | {BROADCAST_BYTES_SETTING: "32000"}):
        (few_keys, many_keys), (few_keys_10x, many_keys_10x) = measure_batches(
            20_000
        ), measure_batches(200_000)
    assert few_keys_10x["read"] < 1.5 * few_keys["read"] < 20_000
    assert few_keys_10x["shuffled"] < 1.5 * few_keys["shuffled"] < 500
    assert many_keys_10x["shuffled"] < 1.5 * many_keys["shuffled"]


def test_layered_state_compacts_layers_and_looks_up_any_number_of_keys(spark, location):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    state = KeyedLayeredState(spark, location, ["id"], sum_by_id, merge_after=2)
    state.load(spark.range(5000).withColumn("n", lit(1).cast("long")))
    for batch_id in range(5):
        state.add(spark.range(batch_id + 1).withColumn("n", lit(10)), batch_id)
    assert sorted(StoredTable(spark, location, by="level").current().values) == [
        "0",
        "2",
        "initial",
    ]

    for num_keys, broadcast_threshold in (
        (MAX_PUSHDOWN_SLOTS, "0"),
        (3000, "0"),
        (3000, "32000"),
    ):
        with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_threshold}):
            result_df = sum_by_id(state.of_keys(spark.range(num_keys)))
            assert_same_rows(
                result_df, [(key, 1 + 10 * max(5 - key, 0)) for key in range(num_keys)]
            )


def test_deduplicated_log_compacts_small_directories_and_handles_extreme_timestamps(
    spark, location
):
    log = DeduplicatedLog(spark, location, merge_after=2)
    base_ts = 1_740_000_000_000_000
    batches = [
        [base_ts, base_ts],
        [base_ts + 1, 2**62],
        [base_ts, base_ts + 2, -(2**62)],
        [2**62, base_ts + 3],
    ]
    for batch_id, micros in enumerate(batches):
        batch_df = create_control_df(spark, zip(micros), "n long").selectExpr(
            "timestamp_micros(n) AS write_time"
        )
        first_count, replay_count = (
            log.add(batch_df, batch_id).rows.count() for _ in range(2)
        )
        assert (
            first_count
            == replay_count
            == len(set(micros).difference(*batches[:batch_id]))
        )
    assert_same_rows(
        log.read().selectExpr("unix_micros(write_time)"), zip(set().union(*batches))
    )
    assert (
        len(
            StoredTable(spark, location, by="write_date")
            .current()
            .paths(["2025-02-19"])
        )
        == 2
    )


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
def test_change_rates_shuffle_each_change_once(spark, location, large):
    job = monitors.ChangeRates(spark, location)
    changes_df = generate_rows(spark, 0, 2000, 1).withColumn(
        "old_image", col("new_image")
    )
    with settings(spark, LARGE_INPUT_CONF if large else {}), measured_work(
        spark
    ) as metrics:
        job.process(job.prepare(changes_df), 0)
    assert sum(row.writes for row in job.result().collect()) == 2000
    assert metrics["shuffled"] < 1.1 * 2000


def test_deduplicated_log_drops_duplicates_before_shuffle_and_handles_timestamp_skew(
    spark, location
):
    # Half of the rows are duplicates of a single row, and most of the others share its timestamp.
    batch_df = spark.range(8000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key",
        "timestamp_seconds(1740000000 - if(id % 10 = 1, id, 0)) AS write_time",
    )
    with settings(spark, LARGE_INPUT_CONF), measured_work(spark) as metrics:
        DeduplicatedLog(spark, location).add(batch_df, 0)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in Path(location).rglob("*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 4001
    assert metrics["shuffled"] < 4100
    assert all(len(slots) < 1000 and slots == sorted(slots) for slots in slots_per_file)


@pytest.mark.parametrize("large", [False, True], ids=["small", "as if large"])
def test_deduplicated_log_treats_nulls_as_equal_and_distinct_from_empty_strings(
    spark, location, large
):
    noon = datetime(2025, 3, 10, 12, tzinfo=UTC)
    first_batch = [
        (None, None, noon),
        (None, None, noon),
        ("a", None, noon),
        ("b", "", None),
        ("b", "", None),
    ]
    second_batch = [
        (None, None, noon),
        ("a", "", noon),
        ("a", "", noon),
        (None, "a", noon),
        ("a", None, noon),
    ]
    log = DeduplicatedLog(spark, location)
    batches = [first_batch, [], second_batch]
    with settings(spark, LARGE_INPUT_CONF if large else {}):
        for batch_id, rows in enumerate(batches):
            added = log.add(
                create_control_df(
                    spark, rows, "pk string, sk string, write_time timestamp"
                ),
                batch_id,
            )
            assert_same_rows(
                added.rows.drop("write_date"), set(rows).difference(*batches[:batch_id])
            )
    assert_same_rows(log.read().drop("write_date"), {*first_batch, *second_batch})


def test_named_stream_query_resumes_from_checkpoint_and_reads_backdated_files(
    spark, awkward_dir, tmp_path, location
):
    input_dir = tmp_path / "item_changes.parquet"
    for batch_id, _ in enumerate(
        deliver_batches(spark, awkward_dir, "item_changes", input_dir)
    ):
        # Set each file's modification time a year before the previous one's to simulate a restored backup.
        mtime = datetime(2025 - batch_id, 1, 1, tzinfo=UTC).timestamp()
        os.utime(input_dir / f"{batch_id}.parquet", (mtime, mtime))
        alerts_df = streams.stream_price_alerts(spark, str(tmp_path), location)
    assert_same_rows(
        alerts_df,
        run_duckdb_query(
            awkward_dir, get_reference_sql("stream_price_alerts")
        ).to_pylist(),
    )
