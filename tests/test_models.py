import math
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.support import (
    assert_same_rows,
    parse_utc,
    to_multiset,
    append_tables,
    run_sql,
    sample_data_dir,
)
from waybook import models, quality
from waybook.sources.tables import SCHEMAS

LABELLED_SHIPMENTS_SQL = """
    SELECT order_id, address, shipped_at, province_id,
        coalesce(province_id IS NOT NULL AND shipped_at < '2025-07-01', false) AS training
    FROM shipments
    LEFT JOIN (
        SELECT l.id, min(p.id) AS province_id
        FROM localities l JOIN provinces p ON p.id = l.province_id
        GROUP BY l.id HAVING count(DISTINCT p.id) = 1
    ) ON id = locality_id
    WHERE address IS NOT NULL
"""
HELD_OUT_ORDERS_SQL = """
    SELECT id, customer_id, ordered_at, cost > 20000 FROM sales_orders
    WHERE cost IS NULL OR ordered_at IS NULL OR ordered_at >= '2025-07-01'
"""
DAILY_COUNTS_SQL = """
    SELECT p.id, shipped_at::DATE, count(*)
    FROM shipments JOIN localities l ON l.id = locality_id JOIN provinces p ON p.id = province_id
    WHERE shipped_at IS NOT NULL
    GROUP BY ALL
"""
FORECAST_START = date(2025, 10, 6)

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])


@pytest.fixture
def tables(spark, sample):
    return {name: spark.read.parquet(f"{sample}/{name}.parquet") for name in SCHEMAS}


@parametrize_scales
def test_province_prediction_beats_majority_class_baseline(spark, scale):
    source = sample_data_dir(scale)
    [(majority_id,)] = to_multiset(
        run_sql(
            source,
            f"SELECT mode(province_id) FROM ({LABELLED_SHIPMENTS_SQL}) WHERE training",
        )
    )
    labelled_df = models.missing_province_prediction(spark, source).where(
        "province_id IS NOT NULL"
    )
    accuracy, baseline = labelled_df.selectExpr(
        "avg(int(province_id = predicted_province_id))",
        f"avg(int(province_id = {majority_id}))",
    ).first()
    assert accuracy >= baseline + 0.30


def test_every_held_out_address_is_assigned_a_training_province(
    spark, odd, as_if_large
):
    predictions_df = models.missing_province_prediction(spark, odd)
    held_out_sql = (
        f"SELECT * EXCLUDE training FROM ({LABELLED_SHIPMENTS_SQL}) WHERE NOT training"
    )
    assert_same_rows(
        predictions_df.drop("predicted_province_id"), run_sql(odd, held_out_sql)
    )
    pairs = to_multiset(predictions_df.select("address", "predicted_province_id"))
    assert len(dict(list(pairs))) == len(pairs)
    # Province 1 is the majority class, and its lower ID also breaks the tie for "Calle B 2".
    assert {province for _, province in pairs} == {1}


def test_predicts_province_from_street_or_postal_code_alone(spark, tmp_path):
    train_rows = [(1, 100, "Calle Sol 1", "2024-01-01")] * 3
    train_rows += [(1, 101, "Calle Peñón 2, CP 77", "2024-01-01")]
    expected = {
        "C. PENON 9": 2,
        "Calle Nueva 1, CP 77": 2,
        "Calle Sol 5": 1,
        "Calle Nueva 1": 1,
    }
    test_rows = [(2, None, address) for address in expected]
    source = append_tables(
        tmp_path, **odd_rows.TABLES | {"shipments": train_rows + test_rows}
    )
    predictions_df = models.missing_province_prediction(spark, source)
    assert (
        dict(predictions_df.select("address", "predicted_province_id").collect())
        == expected
    )


def test_province_prediction_does_not_leak_held_out_localities(spark, tables):
    expected_df = models.missing_province_prediction(spark, tables).drop("province_id")
    masked_locality = F.when(
        F.col("shipped_at") < parse_utc("2025-07-01"), F.col("locality_id")
    )
    tables["shipments"] = tables["shipments"].withColumn("locality_id", masked_locality)
    result_df = models.missing_province_prediction(spark, tables).drop("province_id")
    assert_same_rows(result_df, expected_df)


def test_wrong_locality_precision_and_recall_on_injected_errors(spark, tables):
    def find_suspects() -> Counter:
        suspects_df = quality.wrong_locality_suspects(spark, tables)
        return to_multiset(
            suspects_df.select("order_id", "address", "proposed_locality_id")
        )

    baseline = find_suspects()
    shipments_df = tables["shipments"]
    wrong_id = tables["localities"].agg(F.max("id")).first()[0]
    is_injected = F.expr(
        f"hash(order_id, shipped_at) % 100 = 0 AND locality_id <> {wrong_id}"
    )
    expected = to_multiset(
        shipments_df.where(is_injected).select("order_id", "address", "locality_id")
    )
    corrupted_locality = F.when(is_injected, wrong_id).otherwise(F.col("locality_id"))
    tables["shipments"] = shipments_df.withColumn("locality_id", corrupted_locality)
    new_suspects = find_suspects() - baseline
    assert expected.total() > 200
    assert (new_suspects & expected).total() >= 0.5 * expected.total()
    assert (new_suspects & expected).total() >= 0.95 * new_suspects.total()


@parametrize_scales
def test_high_cost_probability_meets_auc_and_calibration_thresholds(spark, scale):
    scored_df = models.high_cost_probability(spark, sample_data_dir(scale)).where(
        "high_cost IS NOT NULL"
    )
    scored_df = scored_df.toArrow().to_pandas()
    n_pos = scored_df.high_cost.sum()
    n_neg = (~scored_df.high_cost).sum()
    rank_sum = scored_df.probability.rank()[scored_df.high_cost].sum()
    assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) >= 0.70
    assert scored_df.probability.mean() == pytest.approx(
        scored_df.high_cost.mean(), abs=0.04
    )


def test_every_held_out_order_is_scored_even_without_training_data(
    spark, odd, as_if_large
):
    scored_df = models.high_cost_probability(spark, odd)
    assert_same_rows(scored_df.drop("probability"), run_sql(odd, HELD_OUT_ORDERS_SQL))
    untrained_df = models.high_cost_probability(
        spark, odd, train_before=date(2000, 1, 1)
    )
    assert all(
        0 <= row.probability <= 1 for row in scored_df.union(untrained_df).collect()
    )


def test_high_cost_probability_does_not_leak_held_out_costs(spark, tables):
    def score_orders():
        return models.high_cost_probability(spark, tables).select(
            "order_id", "probability"
        )

    expected_df = score_orders()
    masked_cost = F.when(F.col("ordered_at") < parse_utc("2025-07-01"), F.col("cost"))
    tables["sales_orders"] = tables["sales_orders"].withColumn("cost", masked_cost)
    assert_same_rows(score_orders(), expected_df)


@parametrize_scales
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    source = sample_data_dir(scale)
    counts = {
        (province, day): count
        for province, day, count in to_multiset(run_sql(source, DAILY_COUNTS_SQL))
    }
    provinces = sorted({province for province, day in counts if day < FORECAST_START})
    days = [FORECAST_START + timedelta(n) for n in range(28)]

    result = sorted(models.province_volume_forecast(spark, source).collect())
    assert [row[:3] for row in result] == [
        (province, day, counts.get((province, day), 0))
        for province in provinces
        for day in days
    ]
    squared_error = naive_squared_error = 0
    for province, day, actual, forecast in result:
        same_weekday = FORECAST_START + timedelta(days.index(day) % 7 - 7)
        squared_error += (forecast - actual) ** 2
        naive_squared_error += (counts.get((province, same_weekday), 0) - actual) ** 2
    assert squared_error <= naive_squared_error


@pytest.mark.parametrize("start", [FORECAST_START, date(2030, 1, 1)])
def test_forecast_is_finite_and_non_negative_with_sparse_or_stale_history(
    spark, odd, start
):
    result_df = models.province_volume_forecast(spark, odd, start)
    forecasts = [row.forecast for row in result_df.collect()]
    assert len(forecasts) == 3 * 28
    assert all(math.isfinite(forecast) and forecast >= 0 for forecast in forecasts)


def test_forecast_does_not_leak_future_data(spark, tables):
    expected_df = models.province_volume_forecast(spark, tables).drop("actual_rows")
    tables["shipments"] = tables["shipments"].where(
        F.col("shipped_at") < parse_utc("2025-10-06")
    )
    assert_same_rows(
        models.province_volume_forecast(spark, tables).drop("actual_rows"), expected_df
    )


def test_forecast_gives_old_history_lower_but_nonzero_weight(spark, tmp_path):
    def make_rows(locality_id: int, days_ago: range) -> list[tuple]:
        return [
            (1, locality_id, "A 1", str(FORECAST_START - timedelta(n)))
            for n in days_ago
        ]

    source = append_tables(
        tmp_path,
        shipments=make_rows(1, range(1, 700))
        + make_rows(2, range(400, 670))
        + make_rows(3, range(1, 271)),
        localities=[(n, "Centro", n) for n in (1, 2, 3)],
        provinces=[(n, "Sur") for n in (1, 2, 3)],
    )
    means_df = (
        models.province_volume_forecast(spark, source)
        .groupBy("province_id")
        .avg("forecast")
    )
    (_, steady_mean), (_, stale_mean), (_, recent_mean) = sorted(means_df.collect())
    assert 0.01 < stale_mean < recent_mean < steady_mean
