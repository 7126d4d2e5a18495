"""Small test cases with hand-calculated expected results. All rows are synthetic."""

from datetime import date, datetime

import pytest

from claimcast.operators.features import FeatureRoles, derive_features
from claimcast.plans import forecasts, monitoring
from claimcast.risk.drift import measure_drift
from claimcast.sources.schemas import COST
from claimcast.sources.tables import read_table
from tests.support import day, write_tables


def vehicle(vehicle_id, start, end):
    dates = {
        "warranty_start_date": datetime(*start, 1),
        "warranty_end_date": datetime(*end, 28),
    }
    return {"vehicle_id": vehicle_id, "model_variant": "v", **dates}


# The observation window is January to February 2020. Vehicle 1 has a claim at age 0 months in one
# source, and vehicle 2 at age 1 in the other. Vehicle 3's warranty starts in February, so its ages
# 1 and 2 are not yet observed.
FLEET = [
    vehicle(1, (2020, 1), (2020, 2)),
    vehicle(2, (2020, 1), (2020, 2)),
    vehicle(3, (2020, 2), (2020, 4)),
]
CLAIM_SOURCES = {
    "claims": [
        {
            "claim_id": 1,
            "vehicle_id": 1,
            "claim_date": datetime(2020, 1, 9),
            COST: 300.0,
        }
    ]
    * 2,
    "claim_sheet": [
        {"claim_id": 2, "vehicle_id": 2, "claim_date": "2020-02-09", COST: "600"}
    ],
}
EXPECTED_SURVIVAL = [("v", 0, 3, 1, 1, pytest.approx(2 / 3)), ("v", 1, 1, 1, 0, 0)]


@pytest.mark.parametrize(
    "others, observed_months, reserve",
    [
        ([], 5, 600 / 2 + 900 / 5),
        ([vehicle(4, (2017, 1), (2019, 12))], 5, 600 / 2 + 900 / 5),
        ([vehicle(4, (2019, 12), (2020, 1))], 6, 600 / 3 + 900 / 6),
        ([vehicle(4, (2019, 1), (2020, 2))], 7, 600 / 2 + 900 / 7),
    ],
    ids=[
        "alone",
        "ended before the records",
        "observed at age 1",
        "observed from age 12",
    ],
)
def test_exposure_is_limited_to_observed_months(
    spark, tmp_path, others, observed_months, reserve
):
    data_dir = write_tables(tmp_path, vehicles=FLEET + others, **CLAIM_SOURCES)
    assert (
        sorted(forecasts.first_claim_survival(spark, data_dir).collect())
        == EXPECTED_SURVIVAL
    )
    expected = ("v", 1, observed_months, 900, 2, pytest.approx(reserve))
    assert forecasts.warranty_reserve_estimate(spark, data_dir).collect() == [expected]


def test_observation_window_can_start_after_first_claim(spark, tmp_path):
    data_dir = write_tables(tmp_path, vehicles=FLEET, **CLAIM_SOURCES)
    reserve_df = forecasts.warranty_reserve_estimate(spark, data_dir, date(2020, 2, 1))
    assert reserve_df.collect() == [("v", 1, 3, 600, 2, 600 / 2 + 600 / 3)]


def test_drift_detection_flags_shifted_feature_and_ignores_sampling_noise(
    spark, sample_dir
):
    df = derive_features(read_table(spark, sample_dir, "claims"))
    baseline_df, sample_df = (
        df.filter(f"pmod(hash(claim_id), 10) {op} 0") for op in (">", "=")
    )
    shifted_df = sample_df.withColumn(
        "ambient_temp_celsius", sample_df.ambient_temp_celsius + 10
    )
    report = measure_drift(
        baseline_df, shifted_df, FeatureRoles.of(df.schema)
    ).collect()
    drifted_features = {
        row.feature: row.verdict for row in report if row.verdict != "stable"
    }
    assert drifted_features == {"ambient_temp_celsius": "shifted"}
    assert sum(row.psi > 0.1 for row in report) > 1


def make_score_row(vehicle_id, score):
    return {
        "run_id": 1,
        "vehicle_id": vehicle_id,
        "scored_at": day(0),
        "risk_score": str(score),
    }


def make_claim_row(vehicle_id, claim_date):
    return {
        "claim_id": vehicle_id,
        "vehicle_id": vehicle_id,
        "claim_date": claim_date,
        COST: 100.0,
    }


def test_decile_lift(spark, tmp_path):
    # Twenty vehicles, two per decile. Both vehicles in the first decile have a claim, as does one
    # in each of the third and tenth deciles.
    scores = [make_score_row(n, 1 - n / 20) for n in range(20)]
    data_dir = write_tables(
        tmp_path,
        past_scores=scores,
        claims=[make_claim_row(n, day(9)) for n in (0, 1, 4, 19)],
    )
    deciles = sorted(monitoring.risk_decile_lift(spark, data_dir).collect())
    assert [row.lift for row in deciles] == [5, 0, 2.5, 0, 0, 0, 0, 0, 0, 2.5]
    assert [row.captured_pct for row in deciles] == [50, 50, *[75] * 7, 100]
    assert deciles[0].mean_score == pytest.approx(0.975)


def test_prevention_rate(spark, tmp_path):
    # Vehicle 0 has a claim exactly at the end of the outreach window. Vehicles 1 to 4 are reached,
    # 5 and 6 are not, and 7 does not qualify for triage.
    attempts = [
        (0, 1, "call"),
        (1, 0, None),
        (2, 14, ""),
        (3, 3, "call"),
        (3, 4, "call"),
        (4, 3, "call"),
    ]
    attempts += [
        (5, 3, " No_Answer "),
        (6, 15, "call"),
        (6, -1, "call"),
        (7, 3, "call"),
    ]
    contacts = [
        {
            "contact_id": n,
            "run_id": 1,
            "vehicle_id": vehicle_id,
            "contacted_at": day(day_offset),
            "action": action,
        }
        for n, (vehicle_id, day_offset, action) in enumerate(attempts)
    ]
    claims = [
        make_claim_row(0, day(14)),
        make_claim_row(1, day(14, seconds=1)),
        make_claim_row(2, day(91)),
    ]
    data_dir = write_tables(
        tmp_path,
        past_scores=[
            *(make_score_row(n, 0.9) for n in range(7)),
            make_score_row(7, 0.7),
        ],
        claims=[*claims, *[make_claim_row(5, day(90))] * 2],
        outreach_contacts=contacts,
    )
    rates = monitoring.triage_prevention_rate(spark, data_dir).collect()
    assert rates == [(1, 1, 4, 1, 0.25, 100, 2, 1, 0.5, 100, 0.5)]
