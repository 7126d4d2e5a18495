import pytest

from tests.support import LARGE_INPUT_SETTINGS, settings


@pytest.fixture(params=[{}, LARGE_INPUT_SETTINGS], ids=["broadcast", "salted"])
def either_plan(spark, request):
    """Run a test with both join strategies: broadcast (small inputs) and salted (large inputs)."""
    with settings(spark, request.param):
        yield
