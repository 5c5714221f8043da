"""Marts over the hand-made fixture, against values worked out by hand:
elapsed days, orders without items, line-weighted means, null freight
outside GMV, unknown sellers and customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators import enrich, marts, quality, reports
from emporium.operators.staging import Staged
from emporium.sources.tables import DataFrames
from tests.golden import raw_frames


@pytest.fixture(scope="module")
def staged(spark):
    return Staged.from_source(DataFrames(raw_frames(spark)))


@pytest.fixture(scope="module")
def lines(staged):
    return enrich.order_lines(staged).cache()


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_order_lines(lines):
    assert lines.count() == 7
    by_order = {}
    for r in lines.collect():
        by_order.setdefault(r.order_id, []).append(r)
    assert sorted(by_order) == ["o1", "o2", "o3", "o4", "o5"]
    assert [len(by_order[o]) for o in sorted(by_order)] == [3, 1, 1, 1, 1]
    assert {o: by_order[o][0].delivery_days for o in by_order} == {"o1": 0, "o2": 2, "o3": None, "o4": -1, "o5": None}
    for r in by_order["o1"]:
        assert r.total_payment_value == Decimal("44.000000000")
        assert r.avg_payment_installments == 2.0
        assert r.avg_review_score == 4.5
    english = sorted((r.product_id, r.product_category_name_english) for r in lines.collect() if r.product_id)
    assert [e for _, e in english] == ["books", "books", None, None, None, None]


def test_daily_sales(lines):
    got = _rows(marts.daily_sales(lines), "order_date")
    assert got == [
        (dt.date(2018, 1, 1), 2, 4, Decimal("70.000000000"), Decimal("4.000000000"), Decimal("44.000000000"), 3.625, 0.5),
        (dt.date(2018, 1, 2), 1, 1, None, None, None, 1.0, None),
        (dt.date(2018, 1, 3), 2, 2, Decimal("12.500000000"), Decimal("1.500000000"), Decimal("14.000000000"), 3.0, -1.0),
    ]


def test_seller_performance(lines):
    got = {r.seller_id: r for r in marts.seller_performance(lines).collect()}
    assert sorted(got) == ["s1", "s2", "s9"]
    s1 = got["s1"]
    assert (s1.seller_state, s1.total_orders, s1.total_item_revenue, s1.total_freight_value) == (
        "SP", 2, Decimal("50.000000000"), Decimal("2.000000000"))
    assert s1.avg_review_score == pytest.approx(10 / 3)
    assert s1.avg_delivery_days == pytest.approx(2 / 3)
    assert tuple(got["s2"])[1:] == ("PR", 1, Decimal("20.000000000"), Decimal("2.000000000"), 4.5, 0.0)
    assert tuple(got["s9"])[1:] == (None, 1, Decimal("5.500000000"), Decimal("0.500000000"), None, -1.0)


def test_state_sales_and_tiles(lines):
    state = marts.state_sales(lines).cache()
    got = {r.customer_state: tuple(r)[1:] for r in state.collect()}
    assert got == {
        "SP": (2, Decimal("44.000000000"), 3.625, 0.5),
        "RJ": (1, None, 1.0, None),
        "MG": (1, Decimal("8.000000000"), 3.0, None),
    }
    order = [r.customer_state for r in reports.states_by_orders(state).orderBy("position").collect()]
    assert order == ["SP", "MG", "RJ"]
    daily = marts.daily_sales(lines)
    assert reports.total_gmv(daily).first()[0] == Decimal("58.000000000")


def test_checks_pass_on_fixture(staged, lines):
    built = {
        "daily_sales": marts.daily_sales(lines),
        "state_sales": marts.state_sales(lines),
        "seller_performance": marts.seller_performance(lines),
    }
    report = quality.quality_report(staged.by_model_name(), built)
    rows = quality.enforce(report)
    assert len(rows) == 16


def test_second_translation_multiplies_lines(spark):
    overrides = {
        "category_translation": (
            ("product_category_name", "product_category_name_english"),
            [("livros", "books"), ("livros", "books-again")],
        )
    }
    staged = Staged.from_source(DataFrames(raw_frames(spark, overrides)))
    assert enrich.order_lines(staged).count() == 9
    assert quality.check_translation_unique(staged.categories).first().failures == 1


def test_null_order_ids_fail_not_null(spark):
    overrides = {
        "shop_orders": (
            ("order_id", "customer_id", "order_purchase_timestamp"),
            [(None, "c1", "2018-01-01 00:00:00"), (None, "c2", "2018-01-01 00:00:00")],
        )
    }
    staged = Staged.from_source(DataFrames(raw_frames(spark, overrides)))
    report = {(r.table_name, r.column_name, r.rule): r.failures
              for r in quality.check_not_null(staged.by_model_name()).collect()}
    assert report[("stg_orders", "order_id", "not_null")] == 2
    unique = {(r.table_name, r.column_name): r.failures for r in quality.check_unique(staged.by_model_name()).collect()}
    assert unique[("stg_orders", "order_id")] == 0
    with pytest.raises(quality.QualityGateError):
        quality.enforce(quality.check_not_null(staged.by_model_name()))


def test_null_purchase_time_fails_daily_rule(spark):
    overrides = {
        "shop_orders": (
            ("order_id", "customer_id", "order_purchase_timestamp"),
            [("o1", "c1", None)],
        )
    }
    staged = Staged.from_source(DataFrames(raw_frames(spark, overrides)))
    daily = marts.daily_sales(enrich.order_lines(staged))
    report = quality.rule_report({"daily_sales": daily}, [("daily_sales", "order_date", "not_null")])
    assert report.first().failures == 1
