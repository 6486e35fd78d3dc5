"""Test model accuracy on holdout data and check for leakage from the holdout period."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from chargebook import Ledger
from chargebook.functions.dates import start_of_day
from chargebook.models.fitting import fit_regression
from chargebook.models.late_payment import predict_late_payment, score_new_statements
from chargebook.models.member_value import predict_member_value, score_new_members
from chargebook.models.payment_volume import forecast_daily_payments
from chargebook.models.promotions import recommend_categories, segment_members
from chargebook.models.unusual_charges import score_unusual_charges
from chargebook.reports.payments import payment_calendar_effects
from chargebook.schemas import DAILY_FACTORS
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.ledgers import read_tables, make_records, write_rows, write_tables

LATE_STATEMENTS_SQL = """
SELECT statement_no, member_no,
       (SELECT coalesce(sum(payment_amt), 0) FROM payments
        WHERE statement_no = s.statement_no AND payment_dt::DATE <= due_dt::DATE) < statement_amt
           AS is_late
FROM statements s SEMI JOIN members USING (member_no)
WHERE statement_amt > 0 AND statement_dt >= '2024-01-01' AND due_dt < '2024-12-01'"""

FIRST_YEAR_CHARGES_SQL = """
SELECT member_no, coalesce(sum(charge_amt) FILTER (age BETWEEN 0 AND 59), 0) AS early_charges,
       coalesce(sum(charge_amt) FILTER (age BETWEEN 60 AND 364), 0) AS later_charges
FROM (SELECT *, charge_dt::DATE - issue_dt::DATE AS age
      FROM members LEFT JOIN charges USING (member_no))
WHERE issue_dt::DATE BETWEEN '2023-03-01' AND '2023-11-30' GROUP BY member_no"""

KNOWN_CHARGES_SQL = """
SELECT member_no, category_no, charge_dt
FROM charges SEMI JOIN members USING (member_no) SEMI JOIN categories USING (category_no)"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def ledger(request, data_dir):
    return str(data_dir / request.param)


def to_indexed_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def write_ledger_with_payment_cutoff(cutoff, ledger, path):
    tables = read_tables(ledger)
    payments = [row for row in tables.pop("payments") if row["payment_dt"]]
    return write_tables(
        path, payments=[p for p in payments if p["payment_dt"] < cutoff], **tables
    )


def read_known_charges(ledger):
    with connect_duckdb(ledger) as conn:
        return conn.sql(KNOWN_CHARGES_SQL).df()


def test_forecast_beats_mean_baseline(spark, ledger, output):
    forecast = to_indexed_pandas(
        forecast_daily_payments(spark, ledger, output_dir=output), "day"
    )
    daily = pd.read_parquet(
        f"{ledger}/payments.parquet"
    ).payment_dt.dt.date.value_counts()
    actual = daily.reindex(pd.date_range("2024-09-01", "2024-11-30").date, fill_value=0)
    baseline = daily.reindex(
        pd.date_range(end="2024-08-31", periods=91).date, fill_value=0
    ).mean()
    assert forecast.actual_count.to_dict() == actual.to_dict()

    sse, baseline_sse = (
        ((actual - pred) ** 2).sum() for pred in (forecast.forecast_count, baseline)
    )
    assert sse <= 0.8 * baseline_sse
    reported = Ledger.open(spark, output).table("payment_forecast_error").first()
    assert tuple(reported) == pytest.approx((sse, baseline_sse))


def test_forecast_ignores_holdout_payments(spark, sample_ledger, tmp_path):
    cutoff_ledger = write_ledger_with_payment_cutoff(
        datetime(2024, 9, 1), sample_ledger, tmp_path
    )
    full, truncated = (
        to_indexed_pandas(forecast_daily_payments(spark, path), "day")
        for path in (sample_ledger, cutoff_ledger)
    )
    np.testing.assert_allclose(truncated.forecast_count, full.forecast_count)


def test_late_payment_scores_meet_auc_and_calibration_thresholds(spark, ledger, output):
    result = predict_late_payment(spark, ledger, output_dir=output)
    assert_matches_sql(result.drop("late_probability"), LATE_STATEMENTS_SQL, ledger)
    scores = to_indexed_pandas(result, "statement_no")
    is_late = scores.is_late
    ranks = scores.late_probability.rank()
    auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert auc >= 0.62
    assert abs(scores.late_probability.mean() - is_late.mean()) <= 0.1

    rescored = to_indexed_pandas(
        score_new_statements(spark, ledger, output, date(2024, 1, 1)), "statement_no"
    )
    np.testing.assert_allclose(
        rescored.late_probability[scores.index], scores.late_probability
    )


def test_late_payment_scores_ignore_later_payments(spark, sample_ledger, tmp_path):
    billing_date = datetime(2024, 5, 31)
    cutoff_ledger = write_ledger_with_payment_cutoff(
        billing_date, sample_ledger, tmp_path
    )
    billed_df = Ledger.open(spark, cutoff_ledger).statements.where(
        "statement_dt <= '2024-05-31'"
    )
    full, truncated = (
        to_indexed_pandas(
            predict_late_payment(spark, path).join(billed_df, "statement_no"),
            "statement_no",
        )
        for path in (sample_ledger, cutoff_ledger)
    )
    assert (truncated.is_late != full.is_late).any()
    np.testing.assert_allclose(truncated.late_probability, full.late_probability)


def test_member_value_ranks_well_and_ignores_later_charges(
    spark, ledger, tmp_path, output
):
    result = predict_member_value(spark, ledger, output_dir=output)
    assert_matches_sql(result.drop("predicted_charges"), FIRST_YEAR_CHARGES_SQL, ledger)
    scores = to_indexed_pandas(result, "member_no").astype(float)
    assert scores.predicted_charges.rank().corr(scores.later_charges.rank()) >= 0.25

    rescored = to_indexed_pandas(
        score_new_members(spark, ledger, output, date(2024, 2, 1)), "member_no"
    )
    np.testing.assert_allclose(
        rescored.predicted_charges[scores.index], scores.predicted_charges
    )

    draft = Ledger.open(spark, ledger).draft(str(tmp_path / "blind"))
    holdout_df = draft.members.where("issue_dt >= '2023-03-01'").join(
        draft.charges, "member_no"
    )
    later_charges = holdout_df.where("datediff(charge_dt, issue_dt) >= 60")
    draft.replace(
        "charges", draft.charges.join(later_charges, "charge_no", "left_anti")
    )
    truncated = to_indexed_pandas(
        predict_member_value(spark, draft.publish().folder), "member_no"
    )
    assert (truncated.later_charges == 0).all()
    np.testing.assert_allclose(
        truncated.predicted_charges, scores.predicted_charges, atol=1e-3
    )


def test_segments_have_low_within_cluster_variance(spark, ledger, output):
    members = to_indexed_pandas(
        segment_members(spark, ledger, output_dir=output), "member_no"
    )
    charges = read_known_charges(ledger)
    counts = pd.crosstab(charges.member_no, charges.category_no)
    assert members.charge_count.to_dict() == counts.sum(axis=1).to_dict()
    assert members.top_category_no.to_dict() == counts.idxmax(axis=1).to_dict()

    profiles = counts.div(members.charge_count, axis=0)
    centroids = profiles.groupby(members.segment).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == members.segment).mean() >= 0.95
    within_cluster_sse = distances[np.arange(len(members)), members.segment].sum()
    assert within_cluster_sse <= 0.7 * ((profiles - profiles.mean()) ** 2).sum().sum()

    stored = to_indexed_pandas(
        Ledger.open(spark, output).table("segment_profiles"), "segment", "category_no"
    )
    np.testing.assert_allclose(
        stored.mean_share.unstack()[centroids.columns], centroids
    )
    sizes = stored.member_count.groupby("segment").max()
    assert sizes.to_dict() == members.segment.value_counts().to_dict()


def test_recommendations_beat_popularity_baseline(spark, ledger):
    charges = read_known_charges(ledger).dropna()
    is_history = charges.charge_dt < datetime(2024, 1, 1)
    history, holdout = (
        charges[mask].groupby("member_no").category_no.agg(set).to_dict()
        for mask in (is_history, ~is_history)
    )
    recommendations = collect_sorted_rows(recommend_categories(spark, ledger))
    category_count = Ledger.open(spark, ledger).categories.count()
    expected_ranks = [
        (m, r)
        for m in sorted(history)
        for r in (1, 2)
        if r <= category_count - len(history[m])
    ]
    assert [row[:2] for row in recommendations] == expected_ranks
    for member, _, category, hit in recommendations:
        assert category not in history[member] and hit == (
            category in holdout.get(member, ())
        )

    member_counts = charges[is_history].groupby("category_no").member_no.nunique()
    popular = sorted(member_counts.index, key=lambda category: -member_counts[category])
    baseline_hits = sum(
        category in holdout.get(member, ())
        for member in history
        for category in [
            category for category in popular if category not in history[member]
        ][:2]
    )
    assert sum(hit for *_, hit in recommendations) > baseline_hits


def test_recommends_only_unused_categories_based_on_similar_members(spark, tmp_path):
    history = [(1, 1), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3), (3, 3), (4, 2), (5, 2)]
    charges = [(*pair, "2023-12-31 23:59:59") for pair in history] + [
        (1, 2, "2024-01-01")
    ] * 50
    ledger = write_tables(
        tmp_path,
        categories=make_records("category_no", 1, 2, 3),
        members=make_records("member_no", *range(1, 7)),
        charges=make_records(
            "charge_no member_no category_no charge_dt",
            *[(n, *c) for n, c in enumerate(charges)],
        ),
    )
    recommendations = recommend_categories(spark, ledger).where(
        "member_no NOT IN (4, 5)"
    )
    assert collect_sorted_rows(recommendations) == [
        (1, 1, 3, False),
        (1, 2, 2, True),
        (2, 1, 2, False),
    ]


def test_rare_value_of_high_cardinality_feature_affects_prediction(spark):
    rows = [([f"tier={n}"], 1.0) for n in range(299) for _ in range(3)] + [
        (["tier=rare"], 9.0)
    ]
    train_df = spark.createDataFrame(rows, "traits array<string>, label double")
    model = fit_regression(train_df, [], LinearRegression(regParam=1e-4))
    predictions = dict(
        collect_sorted_rows(model.transform(train_df), "label", "prediction")
    )
    assert predictions == pytest.approx({1: 1, 9: 9}, abs=0.1)


def test_promotions_work_with_thousands_of_categories(spark, tmp_path):
    charges = [
        (member, category)
        for member in range(2000)
        for category in (member, *[member % 5] * 3)
    ]
    ledger = write_tables(
        tmp_path,
        categories=make_records("category_no", *range(2000)),
        members=make_records("member_no", *range(2000)),
        charges=make_records(
            "charge_no member_no category_no", *[(n, *c) for n, c in enumerate(charges)]
        ),
    )
    draft = Ledger.open(spark, ledger).draft(ledger)
    draft.replace(
        "charges", draft.charges.withColumn("charge_dt", start_of_day(date(2023, 1, 1)))
    )
    draft.publish()
    segments = set(
        collect_sorted_rows(
            segment_members(spark, ledger), "top_category_no", "segment"
        )
    )
    assert len(segments) == len({segment for _, segment in segments}) == 5
    recommendations = collect_sorted_rows(
        recommend_categories(spark, ledger), "member_no", "category_no"
    )
    assert len(set(recommendations)) == 4000
    assert all(
        category % 5 == member % 5 and category != member
        for member, category in recommendations
    )


def test_inflated_charges_score_highest(spark, sample_ledger, tmp_path):
    tables = read_tables(sample_ledger)
    # Inject synthetic decimal point errors into normal charges.
    outliers = [
        row for row in tables["charges"][::500] if (row["charge_amt"] or 0) > 20
    ]
    for row in outliers:
        row["charge_amt"] *= 1000
    scores = to_indexed_pandas(
        score_unusual_charges(spark, write_tables(tmp_path, **tables)), "charge_no"
    )
    assert len(scores) == len(tables["charges"])
    percentiles = scores.unusual_score.rank(pct=True)[
        [row["charge_no"] for row in outliers]
    ]
    assert percentiles.min() > 0.98


def test_upheld_disputes_score_higher_than_dismissed_ones(spark, data_dir):
    ledger = data_dir / "sf0.1"
    scores = to_indexed_pandas(
        score_unusual_charges(spark, str(ledger)), "charge_no"
    ).unusual_score
    disputes = pd.read_parquet(ledger / "charge_disputes.parquet")
    mean_percentile = (
        disputes.charge_no.map(scores.rank(pct=True)).groupby(disputes.outcome).mean()
    )
    assert mean_percentile["upheld"] > 0.8 and mean_percentile["dismissed"] < 0.6


def test_anomaly_score_is_relative_to_member_baseline(spark, tmp_path):
    amounts = [*[(1, 5)] * 200, *[(2, 900)] * 200, (1, 900), (3, 900), (1, None)]
    charges = make_records(
        "charge_no member_no charge_amt", *[(n, *a) for n, a in enumerate(amounts)]
    )
    ledger = write_tables(
        tmp_path, members=make_records("member_no", 1, 2), charges=charges
    )
    scores = dict(
        collect_sorted_rows(
            score_unusual_charges(spark, ledger), "charge_no", "unusual_score"
        )
    )
    assert scores[399] < 1 and scores[400] > 3
    assert scores[401] is None and scores[402] is None


def test_recovers_effect_of_external_factor(spark, tmp_path):
    days = [date(2024, 4, 1) + timedelta(offset) for offset in range(30)]
    rain = {day: day.day % 3 for day in days}
    dates = [day.isoformat() for day in days for _ in range(1 + rain[day])]
    payments = make_records(
        "payment_no payment_dt payment_amt", *[(*p, 10) for p in enumerate(dates)]
    )
    ledger = write_tables(tmp_path, payments=payments)
    factors = make_records(
        "day factor value", *[(day, "rain", rain[day]) for day in days]
    )
    write_rows(tmp_path / "daily_factors.parquet", DAILY_FACTORS, factors)
    rain_effect = (
        payment_calendar_effects(spark, ledger, ledger).where("factor = 'rain'").first()
    )
    assert tuple(rain_effect)[1:] == pytest.approx((30, 1.0, 0.5, 1.0, 0.5))


def test_outlier_date_has_limited_impact_on_calendar_effects(
    spark, sample_ledger, tmp_path
):
    tables = read_tables(sample_ledger)
    tables["payments"] += make_records(
        "payment_no payment_amt payment_dt", (-1, 10, "1970-01-01")
    )
    baseline, with_outlier = (
        payment_calendar_effects(spark, path).where("factor = 'weekend'").first()
        for path in (sample_ledger, write_tables(tmp_path, **tables))
    )
    assert 31 <= with_outlier.day_count - baseline.day_count < 62
    assert with_outlier.count_correlation == pytest.approx(
        baseline.count_correlation, abs=0.02
    )


@pytest.mark.parametrize("fixture", ["awkward_ledger", "empty_ledger"])
def test_models_handle_edge_case_and_empty_ledgers(spark, request, fixture):
    ledger = request.getfixturevalue(fixture)
    late_scores = predict_late_payment(spark, ledger).where(
        "late_probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        late_scores.drop("late_probability"), LATE_STATEMENTS_SQL, ledger
    )
    value_scores = predict_member_value(spark, ledger).where(
        "predicted_charges BETWEEN 0 AND 1e20"
    )
    assert_matches_sql(
        value_scores.drop("predicted_charges"), FIRST_YEAR_CHARGES_SQL, ledger
    )
    forecast = forecast_daily_payments(spark, ledger).where(
        "forecast_count BETWEEN 0 AND 100"
    )
    assert forecast.count() == 91

    charges = read_known_charges(ledger)
    assert segment_members(spark, ledger).count() == charges.member_no.nunique()
    assert (
        recommend_categories(spark, ledger).count() <= 2 * charges.member_no.nunique()
    )
    assert score_unusual_charges(spark, ledger).where("isnan(unusual_score)").isEmpty()
