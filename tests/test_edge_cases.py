"""Handwritten edge cases: duplicates by padding, case and accents, NULL keys, band gaps."""

from decimal import Decimal as D

import pytest

from tests.fixture_rows import fixture_df
from thali.operators import analyses, cleaning, kpis, profiling
from thali.operators.star import key_violations
from thali.plans.warehouse import build_star


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    from thali.sources.store import TableStore
    store = TableStore(spark, str(tmp_path_factory.mktemp("edge")))
    return build_star(fixture_df(spark), store)


def test_profiles(spark):
    raw = fixture_df(spark)
    assert list(profiling.null_profile(raw).first()) == [0, 1, 1, 0, 0, 0, 0, 1, 2, 1]
    assert list(profiling.blank_profile(raw).first()) == [0, 0, 0, 0, 1, 0]


def test_duplicates_and_clean(spark, star):
    raw = fixture_df(spark)
    sizes = sorted(r.duplicate_count for r in cleaning.duplicate_groups(raw).collect())
    assert sizes == [2, 4]
    assert star.clean.count() == 12
    assert cleaning.rows_removed(raw, star.clean).first().rows_removed == 4
    # The NULL rating row loses to its zero twin; the padded and accented copies lose to row 1.
    assert star.clean.where("order_date = date'2024-12-31'").first().rating == D("0.0")
    assert cleaning.duplicate_groups(star.clean).count() == 0


def test_dimensions_and_fact(star):
    sizes = [star.dim_date.count(), star.dim_location.count(), star.dim_restaurant.count(),
             star.dim_category.count(), star.dim_dish.count()]
    assert sizes == [5, 5, 2, 3, 3]
    weeks = [r.week for r in star.dim_date.orderBy("full_date").collect()]
    assert weeks == [52, 0, 0, 1, 13]
    assert {r.restaurant_name for r in star.dim_restaurant.collect()} == {"Cafe Uno", "Spice Hub"}
    assert all(r.violations == 0 for r in key_violations(star).collect())


def test_kpis(star):
    row = kpis.kpi_summary(star.fact).first()
    assert row.total_orders == 10
    assert row.total_revenue == "0.00 INR Million"
    assert row.average_price == "266.33 INR"
    assert row.average_rating == D("3.60")


def test_reports(star):
    monthly = [(r.year, r.month_name, r.total_orders, r.total_revenue)
               for r in analyses.monthly_trend(star).collect()]
    assert monthly == [(2024, "December", 1, D("200.00")), (2025, "January", 4, D("598.49")),
                       (2025, "April", 5, D("1598.50"))]
    assert [(r.year, r.quarter, r.total_orders) for r in analyses.quarterly_orders(star).collect()] == [
        (2024, 4, 1), (2025, 1, 4), (2025, 2, 5)]
    assert [(r.day_name, r.total_orders) for r in analyses.day_of_week_orders(star).collect()] == [
        ("Sunday", 2), ("Tuesday", 6), ("Wednesday", 1), ("Saturday", 1)]
    assert [(r.city, r.total_orders) for r in analyses.top_cities(star).collect()] == [
        ("Bengaluru", 4), ("Mumbai", 4), ("Aurangabad", 2)]
    assert [(r.state, r.total_revenue) for r in analyses.state_revenue(star).collect()] == [
        ("Maharashtra", D("1798.50")), ("Karnataka", D("598.49")), ("Bihar", None)]
    assert [(r.category, r.total_order) for r in analyses.category_orders(star).collect()] == [
        ("Rice", 5), ("Tiffin", 4), ("", 1)]
    assert [(r.category, r.avg_rating) for r in analyses.cuisine_performance(star).collect()] == [
        ("Rice", D("3.08")), ("Tiffin", D("4.00")), ("", D("4.10"))]
    assert [(r.price_range, r.total_orders) for r in analyses.price_range_distribution(star).collect()] == [
        ("500+", 4), ("100 - 199", 2), ("300 - 499", 2), ("200 - 299", 1), ("Under 100", 1)]
    assert [(r.rating, r.total_orders) for r in analyses.rating_distribution(star).collect()] == [
        (D("4.50"), 2), (D("4.10"), 4), (D("4.00"), 1), (D("3.00"), 1), (D("0.00"), 1), (None, 1)]


def test_contiguous_bands(star):
    rows = {r.price_range: r.total_orders
            for r in analyses.price_range_distribution(star, contiguous=True).collect()}
    assert rows[None] == 1 and rows["100 - 199"] == 3 and rows["500+"] == 1


def test_empty_input(spark, tmp_path):
    from thali.schemas import ORDER_SCHEMA
    from thali.sources.store import TableStore
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert list(profiling.null_profile(empty).first()) == [None] * 10
    star = build_star(empty, TableStore(spark, str(tmp_path / "empty")))
    row = kpis.kpi_summary(star.fact).first()
    assert row.total_orders == 0 and row.total_revenue is None and row.average_rating is None
    assert cleaning.rows_removed(empty, star.clean).first().rows_removed == 0
    assert analyses.monthly_trend(star).count() == 0
