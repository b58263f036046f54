"""Test user-defined labels on schemas and tables."""

import pytest

from tests.rows import event, events
from tillbook.plans.loads import load_full
from tillbook.plans.reporting import rebuild_report

EDGE_CASE_LABELS = {"owner": "it's (a,b) \\ é)", "empty": ""}


def test_labels_override_defaults_and_persist_across_reloads_and_restarts(
    warehouse, restart
):
    warehouse.set_up(
        {
            "facts": {"layer": "bronze", "team": "growth"},
            "data_schema": EDGE_CASE_LABELS,
        }
    )
    warehouse.set_up({"facts": {"layer": "silver"}, "report": EDGE_CASE_LABELS})
    warehouse = restart(warehouse)
    for _ in range(2):
        load_full(warehouse, events(event()))
        rebuild_report(warehouse)
    assert warehouse.labels() == {
        "data_schema": {"layer": "data"} | EDGE_CASE_LABELS,
        "assertion_schema": {"layer": "assertions"},
        "facts": {"layer": "silver", "team": "growth"},
        "report": {"layer": "report"} | EDGE_CASE_LABELS,
    }


@pytest.mark.parametrize(
    "labels",
    [{"other": {"a": "b"}}, {"facts": {"a,b": "c"}}, {"data_schema": {"a": "b), (c"}}],
)
def test_unknown_objects_and_unparseable_labels_are_rejected(warehouse, labels):
    with pytest.raises(ValueError):
        warehouse.set_up(labels)
