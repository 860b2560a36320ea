"""Test approximate quartiles against sorted prices and the valuation model on held-out deals."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.estate import queries, sql
from martwright.estate.tables import PROPERTIES, TRANSACTIONS
from martwright.estate.valuation import predict_deal_prices
from martwright.sources.tables import read_tables
from tests.support import assert_matches_sql, rows, run_sql, table


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    segment_prices = {
        row[:2]: row[2] for row in run_sql(sql.SEGMENT_PRICES, data_dir).fetchall()
    }
    estimates = rows(queries.approx_district_price_quartiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(segment_prices)
    for district, property_type, deal_count, *quartiles in estimates:
        prices = segment_prices[district, property_type]
        assert deal_count == len(prices)
        for price, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            min_rank = max(math.floor((quantile - 0.01) * deal_count), 1)
            assert (
                price
                in prices[min_rank - 1 : math.ceil((quantile + 0.01) * deal_count)]
            )


def test_every_deal_with_price_area_and_date_has_a_prediction(spark, data_dir):
    predictions_df = queries.predict_deal_price(spark, data_dir)
    expected_sql = f"SELECT * EXCLUDE (area) FROM ({sql.VALUED_DEALS})"
    assert_matches_sql(predictions_df.drop("predicted_price"), expected_sql, data_dir)
    assert all(
        0 < price < math.inf for (price,) in rows(predictions_df, "predicted_price")
    )


def test_model_beats_baseline_without_target_leakage(spark, sample_dir):
    transactions_df, properties_df = read_tables(
        spark, sample_dir, TRANSACTIONS, PROPERTIES
    )
    valuation = predict_deal_prices(transactions_df, properties_df)
    deals = valuation.predictions.toPandas().merge(
        run_sql(sql.VALUED_DEALS, sample_dir).df()
    )
    test_deals = deals[deals.is_test]
    unit_price = (deals.price / deals.area)[~deals.is_test].median()
    model_error, baseline_error = (
        (predicted / test_deals.price - 1).abs().median()
        for predicted in (test_deals.predicted_price, test_deals.area * unit_price)
    )
    assert model_error < 0.4 * baseline_error
    assert valuation[1:] == (
        pytest.approx(model_error, 1e-12),
        pytest.approx(baseline_error, 1e-12),
        True,
    )

    perturbed_price = F.expr("if(deal_date >= '2026-01-01', 7, 1) * price")
    rerun_df = predict_deal_prices(
        transactions_df.withColumn("price", perturbed_price), properties_df
    ).predictions
    assert rows(rerun_df.drop("price")) == rows(valuation.predictions.drop("price"))


@pytest.mark.parametrize("training_deals", [0, 1, 3])
def test_predicts_unseen_property_price_with_little_or_no_training_data(
    spark, training_deals
):
    properties = [
        {"property_id": 1, "area": 10.0, "address": "г. Ан, 1"},
        {"property_id": 2, "area": 5.0},
    ]
    sales = [(2, date(2026, 2, 1))] + [(1, date(2024, 1, 1))] * training_deals
    deals = [
        {
            "transaction_id": i,
            "property_id": property_id,
            "deal_date": deal_date,
            "price": 1000,
        }
        for i, (property_id, deal_date) in enumerate(sales)
    ]
    valuation = predict_deal_prices(
        table(spark, TRANSACTIONS, deals), table(spark, PROPERTIES, properties)
    )
    [(price,)] = rows(valuation.predictions.where("is_test"), "predicted_price")
    assert price == pytest.approx(500 if training_deals else 5, rel=1e-2)
