"""Tests for the combined claim history of both sales channels, which uses string IDs."""

import pytest

from claimcast.operators.history import get_latest_claims
from claimcast.sources.tables import create_local_dataframe, read_table
from tests.support import day


def test_latest_claims_breaks_ties_by_greatest_string_id(spark):
    rows = [(claim_id, "v", day(0)) for claim_id in ("B", "BA", None, "Az")]
    claims = create_local_dataframe(
        spark, rows, "claim_id string, vehicle_id string, claim_date timestamp_ntz"
    )
    assert get_latest_claims(claims, ["claim_id"]).collect() == [("v", "BA")]
