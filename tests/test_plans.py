"""Tests that physical plans scale to large inputs: pushdown, pruning, shuffles and skew handling."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from swapbars.operators import bars
from swapbars.operators.blocks import BlockJoin, BlockRange
from swapbars.plans.extraction import extraction, store_swaps
from swapbars.plans.fetching import FetchFolder
from swapbars.plans.stores import Stores
from swapbars.queries import market, steps
from swapbars.scale.scratch import stage
from swapbars.session import MAX_WINDOW_ROWS, temporary_defaults, temporary_settings
from swapbars.sources.warehouse import Warehouse
from tests.chains import TOPICS, V2_POOL, V3_DEAR_POOL, V3_POOL, ChainBuilder, payload
from tests.sabotage import list_data_files, unreadable


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scan. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_pool_and_topic_filters_are_pushed_down_to_fetched_log_scan(
    spark, small_tables, tmp_path
):
    source = Warehouse(spark, small_tables)
    FetchFolder(spark, str(tmp_path)).add_replies(source.table("node_replies"))
    logs_df = Warehouse(spark, str(tmp_path)).table("chain_logs")
    fetched = source.with_tables(chain_logs=logs_df)
    pool = fetched.log_swaps().first().pool_address
    filtered = fetched.only_pools(
        fetched.known_pools().filter(F.col("pool_address") == pool)
    )
    pushed_filters = "".join(
        line
        for line in explain_plan(filtered.log_swaps()).splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        f"EqualTo(address,{pool})" in pushed_filters
        and f"EqualTo(topic0,{filtered.known_pools().first().swap_topic})"
        in pushed_filters
    )
    assert (
        filtered.log_swaps().count()
        == filtered.with_tables(chain_logs=logs_df.drop("topic0")).log_swaps().count()
        > 0
    )


def test_single_pool_read_prunes_dex_partitions_and_row_groups(spark, tmp_path):
    chain = ChainBuilder()
    chain.log(V2_POOL, TOPICS["v2"], payload(1, 0, 0, 1), 1)
    for i in range(4000):
        chain.swap(i // 4, 1, -2, V3_DEAR_POOL if i % 20 else V3_POOL)
    warehouse = chain.save(spark, tmp_path)
    stores = Stores(spark, str(tmp_path / "out"))
    with temporary_settings(spark, {"parquet.block.size": 10_000}):
        store_swaps(warehouse, stores)
    with unreadable(
        {
            file
            for file in list_data_files(stores.swaps.path)
            if file.parent.name == "of_dex=two"
        }
    ):
        swaps_df = stores.swaps_of(
            warehouse.known_pools().filter(F.col("pool_address") == V3_POOL), warehouse
        )
        assert swaps_df.count() == 200 and count_scanned_rows(swaps_df) < 600


def test_logs_are_shuffled_once_before_write_when_blocks_exceed_broadcast_limit(
    spark, small_tables, tmp_path
):
    warehouse = Warehouse(spark, small_tables)
    stores = Stores(spark, str(tmp_path))
    store_swaps(
        warehouse.with_tables(
            chain_logs=warehouse.table("chain_logs").filter("log_index % 2 = 0")
        ),
        stores,
    )
    no_broadcast_conf = {
        "spark.swapbars.maxBroadcastBytes": 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(
        spark, {**no_broadcast_conf, "spark.sql.adaptive.enabled": "false"}
    ):
        with extraction(warehouse, stores) as extracted:
            plans = explain_plan(extracted.swaps), explain_plan(
                warehouse.dated_log_swaps()
            )
    for plan in plans:
        shuffles = [
            node for node in plan.split("\n\n") if "Arguments: hashpartitioning" in node
        ]
        assert sum("payload" in node for node in shuffles) == 1 < len(shuffles)


def test_block_join_spreads_hot_and_null_keys_across_partitions(spark, as_if_huge):
    logs_df = spark.range(3000).selectExpr(
        "string(id) AS tx_hash", "id AS log_index", "array(7, NULL, id)[id % 3]"
    )
    logs_df = logs_df.toDF("tx_hash", "log_index", "block_number")
    blocks_df = spark.range(3000).selectExpr(
        "id AS block_number", "timestamp_seconds(id) AS block_ts"
    )
    with temporary_settings(
        spark, {MAX_WINDOW_ROWS.key: 100, "spark.sql.adaptive.enabled": "false"}
    ):
        block_join = BlockJoin(logs_df, blocks_df, 3000)
        joined_df = block_join.with_time(block_join.deal(logs_df))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 600
        )
        assert (
            joined_df.filter("unix_seconds(block_ts) <=> block_number").count() == 3000
        )


def test_block_range_filter_is_pushed_down_to_log_scan(spark, small_tables):
    plan = explain_plan(
        Warehouse(spark, small_tables).only_blocks(BlockRange(100, 200)).log_swaps()
    )
    assert (
        "GreaterThanOrEqual(block_number,100)" in plan
        and "LessThanOrEqual(block_number,200)" in plan
    )


def test_logs_to_bars_plan_has_two_shuffles_and_no_python_udfs(spark, small_tables):
    plan = explain_plan(
        bars.make_bars(Warehouse(spark, small_tables).log_trades(), "5min")
    )
    assert plan.count("Arguments: hashpartitioning") == 2
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "SinglePartition", "Cartesian", "NestedLoop")
    )


def test_scans_prune_unused_columns(spark, small_tables):
    plan = explain_plan(
        bars.make_bars(
            Warehouse(spark, small_tables).stored_trades(), "1H", ["n_trades"]
        )
    )
    assert "ReadSchema: struct<pool_address:string,block_ts:timestamp>" in plan


def test_pools_are_not_broadcast_above_size_limit(spark, small_tables, as_if_huge):
    assert "Broadcast" not in explain_plan(
        Warehouse(spark, small_tables).stored_trades()
    )


def test_shuffle_join_splits_skewed_pool_partition(spark, sample_tables, as_if_huge):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    warehouse = Warehouse(spark, sample_tables)
    swaps_df = warehouse.table("stored_swaps")
    hot_pool_df = swaps_df.withColumn(
        "pool_address", F.lit(warehouse.scaled_pools().first().pool_address)
    )
    skewed = warehouse.with_tables(
        stored_swaps=stage(
            swaps_df.union(hot_pool_df).union(hot_pool_df).repartition(8)
        )
    )
    with temporary_defaults(spark, small_partition_conf):
        pool_bars_df = bars.make_bars(
            skewed.stored_trades(), "1D", ["volume0"], by=["pool_address"]
        )
        pool_bars_df.collect()
    assert "skew=true" in explain_plan(pool_bars_df)


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "100, Partial" in explain_plan(market.largest_trades(spark, small_tables))


def test_pool_candidates_span_partitions_without_auto_broadcast(spark, small_tables):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = (
            steps.pool_candidates(spark, small_tables)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_sizes) == 8


def test_log_deduplication_does_not_sort(spark, small_tables):
    assert "Sort" not in explain_plan(Warehouse(spark, small_tables).log_swaps())


def test_gap_filling_generates_empty_bars_after_last_shuffle(spark, small_tables):
    filled_df = bars.fill_gaps(
        bars.make_bars(Warehouse(spark, small_tables).stored_trades(), "5min"), "5min"
    )
    assert explain_plan(filled_df).index("Generate") < explain_plan(filled_df).index(
        "Exchange"
    )
    partition_sizes = [
        size for _, size in filled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
