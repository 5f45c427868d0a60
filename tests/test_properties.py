"""Properties over generated legs: totals agree across analyses, cleaning
is idempotent and the partitioning of the input changes no result.

The generated legs are made up for the test; they mix valid and dirty codes,
nulls, NaN cargo, negative passengers and out-of-range years and months.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.operators.cleaning import clean_legs
from legstats.plans import traffic
from tests.conftest import assert_same_rows

CODES = st.sampled_from(["0", "2", "1", "D", "02", " 2", None])
AIRPORTS = st.sampled_from(["SXAA", "SXBB", "QCCC", "sxaa", None])
LEG = st.tuples(
    st.sampled_from(["AAA", "BBB", "ccc", None]),
    CODES,
    AIRPORTS,
    AIRPORTS,
    st.one_of(st.none(), st.integers(-5, 500)),
    st.one_of(st.none(), st.floats(0, 1e4, allow_nan=False), st.just(float("nan"))),
    st.one_of(st.none(), st.integers(1999, 2026)),
    st.one_of(st.none(), st.integers(0, 13)),
    st.sampled_from(["Doméstica", "Internacional", "DOMÉSTICA", None]),
)
SCHEMA = (
    f"{S.CARRIER} string, {S.LEG_CODE} string, {S.ORIGIN} string, {S.DESTINATION} string, {S.PASSENGERS} bigint, "
    f"{S.CARGO} double, {S.YEAR} int, {S.MONTH} int, {S.NATURE} string"
)


def total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LEG, min_size=0, max_size=40))
def test_totals_agree_and_cleaning_is_idempotent(spark, rows):
    legs = clean_legs(spark.createDataFrame(rows, SCHEMA))
    grand = traffic.grand_total_passengers(legs).first()[0]
    assert total(traffic.carrier_ranking(legs), "total_passengers") == grand
    assert total(traffic.yearly_traffic(legs), "total_passengers") == grand
    assert total(traffic.monthly_seasonality(legs), "total_passengers") == grand
    assert total(traffic.nature_distribution(legs), "total_passengers") == grand
    assert total(traffic.airport_totals(legs), "total_passengers") == 2 * grand
    assert total(traffic.top_carriers_with_others(legs), "total_passengers") == grand
    assert_same_rows(clean_legs(legs).toPandas(), legs.toPandas())


def test_partitioning_changes_no_analysis(spark, sf001):
    from legstats.sources.tables import read_legs

    raw = read_legs(spark, sf001)
    one, many = clean_legs(raw.coalesce(1)), clean_legs(raw.repartition(13, F.rand(7)))
    for analysis in (traffic.carrier_ranking, traffic.top_routes, traffic.market_share, traffic.dataset_summary):
        assert_same_rows(analysis(many).toPandas(), analysis(one).toPandas(), ordered=True)
