"""Tests for labels, claim chains and latest claims against hand-computed results."""

from claimcast.operators import history
from tests.support import day, frame


def create_claims_df(spark, *rows):
    records = [dict(zip(history.HISTORY_COLUMNS, row)) for row in rows]
    return frame(spark, "claims", records)


def labels(labelled_df):
    return sorted(
        map(tuple, labelled_df.select("claim_id", "label").collect()), key=str
    )


def test_horizon_uses_elapsed_days_not_calendar_days(spark):
    late_evening = day(0, hours=23)
    df = create_claims_df(
        spark,
        (1, 10, late_evening),
        (2, 10, day(91, hours=22)),
        (3, 20, late_evening),
        (4, 20, day(91, hours=23)),
    )
    assert labels(history.label_rows(df)) == [(1, 1), (2, 0), (3, 0), (4, 0)]
    assert labels(history.label_rows(df, horizon_days=91)) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
    ]


def test_claims_with_null_vehicle_or_date_are_not_matched_as_repeats(spark):
    df = create_claims_df(
        spark, (1, None, day(0)), (2, None, day(1)), (3, 10, day(0)), (4, 10, None)
    )
    assert labels(history.label_rows(df)) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_duplicates_count_as_repeats_in_row_labels_but_not_claim_labels(spark):
    df = create_claims_df(spark, *[(1, 10, day(0))] * 3)
    assert labels(history.label_rows(df)) == [(1, 0), (1, 1), (1, 1)]
    assert labels(history.label_claims(df)) == [(1, 0)]


def test_negative_labels_are_censored_until_horizon_elapses(spark):
    df = create_claims_df(
        spark, (1, 10, day(9)), (2, 20, day(10)), (3, 30, day(99)), (4, 30, day(100))
    )
    assert labels(history.censor_labels(df)) == [(1, 0), (2, None), (3, 1), (4, None)]


def test_latest_claims_treats_null_date_as_latest_and_breaks_ties_by_greatest_id(spark):
    df = create_claims_df(
        spark, (1, 10, None), (2, 10, day(5)), (3, 20, day(1)), (4, 20, day(1))
    )
    assert sorted(history.get_latest_claims(df, ["claim_id"]).collect()) == [
        (10, 1),
        (20, 4),
    ]


def test_chain_ends_at_first_gap_exceeding_horizon(spark):
    offsets = [0, 90, 180, 271, 400, 401]
    df = create_claims_df(
        spark, *((claim_id, 10, day(offset)) for claim_id, offset in enumerate(offsets))
    )
    chains = history.find_chains(df).select("first_claim_id", "ended", "claim_count")
    assert sorted(chains.collect()) == [(0, day(180), 3), (4, day(401), 2)]
