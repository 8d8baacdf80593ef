"""Test event deduplication that shuffles only events with multiple versions."""

from __future__ import annotations

import pytest

from hubsync.plans.hub import events
from hubsync.sources.hub import open_hub
from tests.support import assert_results_equal


@pytest.mark.parametrize(
    "read",
    [
        lambda hub: events.get_live_events(hub, ["program", "data_values"]),
        lambda hub: events.get_events_for_programs(hub, "PrgLearning", other_ids=True),
    ],
)
@pytest.mark.parametrize("bits", [2**27, 256])
def test_project_current_events_matches_direct_read(
    spark, untidy_dir, monkeypatch, read, bits
):
    monkeypatch.setattr("hubsync.operators.sieve.SIEVE_BITS", bits)
    hub = open_hub(spark, untidy_dir)
    assert_results_equal(events.project_current_events(hub, read), read(hub))
