"""Check each job that can be expressed in plain SQL against its reference query, on sample and edge-case tables."""

import pytest

from hazeline import statements
from hazeline.cli import get_jobs
from tests.compare import assert_frames_equal, run_reference_query


@pytest.mark.parametrize(
    "name", [name for name in get_jobs() if name in statements.names()]
)
def test_job_matches_reference_query(spark, any_dir, name):
    expected = run_reference_query(name, any_dir)
    assert not expected.empty
    assert_frames_equal(get_jobs()[name](spark, any_dir), expected)
