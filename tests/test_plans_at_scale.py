"""Check physical plan properties that cannot be verified from results on small datasets."""

import re
import subprocess
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from closebook import runtime
from closebook.operators import kernels
from closebook.operators.catalog import classify_assets
from closebook.operators.joins import with_group_aggregates
from closebook.sources.dataset import Dataset
from closebook.sources.files import StoragePath
from tests.support import get_all_queries, get_final_plan

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_final_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "rolling_metrics",
        "tick_returns",
        "price_analytics",
        "sharpe_ratios",
        "volatility_percentile",
        "decayed_volatility",
        "drawdown_episodes",
        "missing_trading_days",
        "rolling_market_beta",
        "table_diff",
    ],
)
def test_query_uses_single_shuffle(plan_of, name):
    assert len(re.findall(r"\bExchange ", plan_of(name))) == 1


@pytest.mark.parametrize(
    "name", ["deduplicate", "daily_top_movers", "cross_asset_peers"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "name:string" not in plan_of("rolling_metrics")
    assert "msg_value" not in plan_of("check_sequential")
    assert "PushedFilters: [Or(LessThan(daily_return,-0.5)" in plan_of(
        "check_accepted_range"
    )


def test_lookback_filter_is_pushed_down_to_both_scans(spark, data_root):
    plan = get_final_plan(
        Dataset(spark, f"{data_root}/sf0.001").landed_quotes(date(2025, 6, 25))
    )
    assert "GreaterThanOrEqual(timestamp,2025-06-25" in plan
    assert "GreaterThanOrEqual(quote_time,2025-06-25" in plan


@pytest.mark.parametrize("join", ["catalog", "group totals"])
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    ticker = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 999).cast("string")
    ticks_df = spark.range(0, 90_000, 1, 8).select(
        ticker.alias("ticker"), F.rand(0).alias("price")
    )
    catalog_df = spark.range(999).selectExpr(
        "string(id) ticker", "'index' type", "'Name' name"
    )
    if join == "catalog":
        joined_df = classify_assets(ticks_df, catalog_df)
    else:
        joined_df = with_group_aggregates(ticks_df, ["ticker"], peak=F.max("price"))
    assert "skew=true" in get_final_plan(joined_df)


def test_executor_kernels_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['closebook'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(
        [kernels.tile_moments, kernels.thin_edges, kernels.PairFilter(1)]
    )
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_scratch_dir_is_created_in_shared_checkpoint_dir(spark, tmp_path):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    session = SimpleNamespace(
        sparkContext=None, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(runtime.create_scratch_dir(session, "rows")).parent == tmp_path


def test_scratch_scope_deletes_only_its_own_dirs_across_threads(spark):
    unscoped_dir = runtime.create_scratch_dir(spark, "outside")
    with runtime.scratch_scope():
        scoped_dirs = runtime.map_in_parallel(
            spark, lambda name: runtime.create_scratch_dir(spark, name), "ab"
        )
    assert [
        StoragePath(spark, path).exists() for path in (unscoped_dir, *scoped_dirs)
    ] == [True, False, False]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(
            SimpleNamespace(sparkContext=context, conf={}), "rows"
        )
