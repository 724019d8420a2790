"""Tests for query plan properties that affect run time only at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, lit

from dishlake.frames import skew_safe_join
from dishlake.operators.typed_names import RESTAURANT_MENTIONS
from dishlake.queries import cleaning, names, reports
from dishlake.schema import FILE_LEDGER, RATINGS
from dishlake.session import override_settings
from dishlake.sources.feeds import PLATFORM3_ORDERS
from dishlake.sources.tables import empty_table, table_path
from tests.support import create_df, write_tables


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame written to Parquet."""
    plans, writer_cls = [], type(spark.range(0).write)
    original_parquet = writer_cls.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
        plans.append(self._df._jdf.queryExecution().explainString(mode))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.daily_orders, {"order_value", "order_datetime"}),
        (reports.order_totals, {"order_value"}),
        (reports.top_restaurants, {"restaurant_id", "order_status", "order_value"}),
        (reports.platform_stats, {"restaurant_id", "order_status", "order_value"}),
        (reports.active_restaurants, {"restaurant_id"}),
    ],
)
def test_report_prunes_columns_and_scans_orders_once(
    spark, data_dir, explained, report, columns
):
    plan = explained(report(spark, data_dir))
    (read_schema,) = re.findall(
        r"(?s)delivery_orders\.parquet.*?ReadSchema: ([^\n]*)", plan
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_timestamp_parameter_filter_is_pushed_down(spark, data_dir, explained):
    assert "GreaterThanOrEqual(order_datetime" in explained(
        reports.sql_query(spark, data_dir)
    )


@pytest.mark.parametrize("job", [cleaning.named_transforms])
def test_mapping_uses_no_python_udfs_or_cross_joins(spark, data_dir, explained, job):
    assert not re.search(
        "Python|InArrow|NestedLoop|Cartesian", explained(job(spark, data_dir))
    )


@pytest.mark.parametrize(
    "job", [names.restaurant_near_duplicates, names.restaurant_mention_matches]
)
def test_name_variants_are_never_broadcast(
    spark, tmp_path, explained, written_plans, job
):
    # The names are fictional.
    restaurant = {
        "restaurant_id": 1,
        "platform_id": 1,
        "restaurant_name": "Burger Barn",
    }
    mention = {
        "mention_id": 1,
        "row_seq": 1,
        "platform_id": 1,
        "restaurant": "Burger Bran",
    }
    input_dir = write_tables(
        tmp_path,
        platforms=[
            {"platform_id": n, "platform_name": f"DeliveryPlatform{n}"}
            for n in (1, 2, 3)
        ],
        restaurants=[restaurant],
        raw_platform1_orders=[mention],
    )
    create_df(spark, RESTAURANT_MENTIONS, [mention]).write.parquet(
        table_path(input_dir, RESTAURANT_MENTIONS)
    )
    matches_df = job(spark, input_dir)
    assert [row.stored_name for row in matches_df.collect()] == ["Burger Barn"]
    plans = "".join([*written_plans, explained(matches_df)])
    join_strategies = re.findall(
        r"(\w+Join).*\nLeft keys.*\b(?:signature|key|added)#", plans
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, explained):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    skewed_df = spark.range(50_000, numPartitions=8).withColumn(
        "key", least("id", lit(100))
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    id_ranges_df = (
        skew_safe_join(skewed_df, min_ids_df, "key")
        .groupBy("key")
        .agg(F.max(expr("id - first")))
    )
    with override_settings(spark, skew_join_conf):
        assert dict(id_ranges_df.collect()) == {
            **dict.fromkeys(range(100), 0),
            100: 49_899,
        }
        assert "skew=true" in explained(id_ranges_df)
