"""Test which data jobs shuffle and broadcast. All test data is synthetic."""

import io
import random
import re
from contextlib import redirect_stdout

import pytest

from tests.support import (
    make_fact_row,
    make_feed_row,
    final_plan,
    frame,
    product_row,
    collect_sorted_rows,
    write_tables,
)
from tillhouse.analytics.products import find_similar_products
from tillhouse.analytics.queries import approx_order_value_quantiles
from tillhouse.models.recommendations import Recommender
from tillhouse.operators import dedup, minhash, overlap
from tillhouse.plans import queries as plans
from tillhouse.quality.queries import near_duplicate_product_names
from tillhouse.reports.queries import daily_revenue_spikes
from tillhouse.sources import dataset
from tillhouse.sources.history import CompactedHistory
from tillhouse.sources.tables import ParquetTable, YearPartitionedTable
from tillhouse.streaming.queries import stream_enrich


def test_trigram_sets_are_never_broadcast(spark, tmp_path):
    names = ["Quiet Folding Lamp", "quiet folding lamp", "Quiet Folding Lamps", "Fan"]
    products = [product_row(id_, name=name) for id_, name in enumerate(names)]
    pairs_df = near_duplicate_product_names(
        spark, write_tables(tmp_path, product_master=products)
    )
    assert "Broadcast" not in final_plan(pairs_df)
    assert collect_sorted_rows(pairs_df, "product1", "product2") == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]


def test_low_similarity_pairs_are_pruned_before_join(spark):
    rows = [(n, [*range(20), *range(100 * n, 100 * n + 9)]) for n in range(1, 300)]
    sets_df = frame(spark, rows, "set_id long, of array<long>")
    assert minhash._find_candidate_pairs(sets_df, "of", 0.8).count() < 30


@pytest.fixture
def undecided(monkeypatch):
    """Record how many candidate pairs reach the lookup join in each overlap search."""
    counts = []
    original_with_prospects = overlap._with_prospects

    def spy_with_prospects(pairs_df, profiles_df):
        counts.append(pairs_df.count())
        return original_with_prospects(pairs_df, profiles_df)

    monkeypatch.setattr(overlap, "_with_prospects", spy_with_prospects)
    return counts


def chance_purchases(spark):
    """Sample 30 of 900 customers for each of 600 products. Most of the 179,700 pairs overlap."""
    rng = random.Random(1)
    rows = [(id_, buyer) for id_ in range(600) for buyer in rng.sample(range(900), 30)]
    return frame(spark, rows, "product_id long, customer_id long")


def test_product_pairs_with_random_overlap_are_pruned_before_lookup(spark, undecided):
    assert find_similar_products(chance_purchases(spark)).isEmpty()
    assert undecided[0] < 100


def test_recommender_prunes_most_candidate_pairs_before_lookup(spark, undecided):
    assert Recommender(chance_purchases(spark)).suggestions().count() == 900 * 5
    assert undecided[0] < 10_000


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput (.*)\nArguments: (.*)", plan.getvalue())
    return [
        (set(re.findall(r"(\w+)#", columns)), partitioning)
        for columns, partitioning in exchanges
    ]


@pytest.fixture
def fact_shuffles(monkeypatch):
    """Record the columns of each shuffle upstream of a fact table append."""
    shuffle_columns = []
    original_append = YearPartitionedTable.append

    def spy_append(table, df):
        shuffle_columns.extend(columns for columns, _ in get_shuffles(df))
        original_append(table, df)

    monkeypatch.setattr(YearPartitionedTable, "append", spy_append)
    return shuffle_columns


@pytest.fixture
def shop_dir(tmp_path):
    """Write a dataset with a resent sale, two new sales, an unknown product and an oversized return."""
    sales = [(1, 1, 2), (2, 1, 1), (3, 9, 1), (4, 2, -(2**31)), (5, 2, 1)]
    return write_tables(
        tmp_path / "shop",
        transaction_feed=[make_feed_row(n, *sale) for n, sale in enumerate(sales)],
        product_master=[product_row(1), product_row(2, "9999999999.99")],
        customer_master=[(1, "Ada", "F")],
        stored_facts=[make_fact_row(1, 1)],
    )


def shuffles_product_names(shuffles):
    assert shuffles
    return any({"order_id", "product_name"} <= columns for columns in shuffles)


def test_merge_does_not_shuffle_product_names_with_new_sales(
    scattered, shop_dir, fact_shuffles
):
    merged_df = plans.fact_correction_merge(scattered, shop_dir)
    expected = [(1, "updated"), (2, "inserted"), (5, "inserted")]
    assert collect_sorted_rows(merged_df, "order_id", "outcome") == expected
    assert not shuffles_product_names(fact_shuffles)


def test_only_keys_in_stored_ranges_are_checked_for_duplicates(
    scattered, tmp_path, monkeypatch
):
    checked_counts = []
    original_absent_from = dedup.absent_from

    def spy_absent_from(df, *args):
        checked_counts.append(df.count())
        return original_absent_from(df, *args)

    existing_df = frame(scattered, [(n,) for n in range(1000)], "id long")
    table = ParquetTable(scattered, str(tmp_path / "table"), existing_df.schema, ["id"])
    table.append(existing_df)
    monkeypatch.setattr(dedup, "absent_from", spy_absent_from)
    table.insert_absent(
        frame(scattered, [(n,) for n in (None, *range(990, 2000))], "id long")
    )
    assert collect_sorted_rows(table.read()) == [(n,) for n in (None, *range(2000))]
    assert checked_counts == [10]


def test_history_lookup_filters_large_batches_by_key_range(scattered, tmp_path):
    def make_orders_df(*bounds):
        return frame(scattered, [(n,) for n in range(*bounds)], "order_id long")

    history = CompactedHistory(
        scattered, str(tmp_path / "history"), make_orders_df(1).schema, ["order_id"]
    )
    history.write(0, make_orders_df(0, 500))
    history.write(1, make_orders_df(500, 1000))
    assert collect_sorted_rows(history.around(make_orders_df(998, 1500), before=2)) == [
        (998,),
        (999,),
    ]


def test_enriched_stream_uses_zstd_compression(scattered, shop_dir, tmp_path):
    enriched_df = stream_enrich(scattered, shop_dir, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(enriched_df, "order_id") == [(1,), (2,), (4,), (5,)]
    files = list((tmp_path / "warehouse").rglob("*.parquet"))
    assert files and all(file.name.endswith(".zstd.parquet") for file in files)


def test_order_totals_partition_count_scales_with_feed_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dataset, "FEED_ROWS_PER_TASK", 10)
    feed = [make_feed_row(n, n, 1) for n in range(130)]
    data_dir = write_tables(
        tmp_path, transaction_feed=feed, product_master=[product_row(1)]
    )
    quantiles_df = approx_order_value_quantiles(spark, data_dir)
    assert any(
        ", 13), REPARTITION_BY_NUM" in partitioning
        for _, partitioning in get_shuffles(quantiles_df)
    )
    assert collect_sorted_rows(quantiles_df) == [(1, 130, 10, 10, 10)]


def test_user_config_overrides_default_partition_sizes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    dataset.Dataset(session, str(tmp_path))
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_daily_revenue_with_product_names_is_shuffled_once(
    scattered, shop_dir, monkeypatch
):
    monkeypatch.setattr(dataset, "FEED_ROWS_PER_TASK", 2)
    shuffles = get_shuffles(daily_revenue_spikes(scattered, shop_dir))
    assert (
        sum({"product_name", "order_date"} <= columns for columns, _ in shuffles) == 1
    )
