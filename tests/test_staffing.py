import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.edge import EDGE_AS_OF, multiset
from receivables.operators import staffing as stf
from receivables.schemas import ASSIGNMENTS, SERVICES


def test_unstaffed_edge_rows_in_order(edge):
    rows = stf.unstaffed_services(edge.services, edge.assignments, EDGE_AS_OF).collect()
    assert [tuple(r) for r in rows] == [
        (3, "Paz, Leo", "31-12-2025", 61),
        (2, None, None, 91),
        (5, "Rey, Ian", "15-11-2025", 152),
        (12, "Soto, Ada", "01-09-2025", 182),
    ]


def test_eligible_services(edge):
    ids = {r["service_id"] for r in stf.eligible_services(edge.services).collect()}
    assert ids == {2, 3, 4, 5, 11, 12}


def test_therapy_with_a_trailing_space_is_kept(spark):
    # Made-up services whose type is mistyped on purpose.
    services = spark.createDataFrame(
        [(1, 1, "A", "B", "TERAPIAS ", None, 1, dt.date(2025, 1, 1)), (2, 2, "A", "B", "terápias", None, 1, dt.date(2025, 1, 1))],
        SERVICES,
    )
    assert {r["service_id"] for r in stf.eligible_services(services).collect()} == {1}


def test_last_assignment_fallbacks(edge):
    rows = {r["service_id"]: r for r in stf.last_assignment(edge.services, edge.assignments, EDGE_AS_OF).collect()}
    assert rows[5]["last_end"] is None and rows[5]["last_end_label"] == "15-11-2025" and rows[5]["gap_days"] == 152
    assert rows[11]["gap_days"] is None and rows[11]["assignment_rows"] == 0
    assert rows[4]["gap_days"] == 60
    assert rows[3]["assignment_rows"] == 2


def _brute_force_periods(rows, known):
    out = Counter()
    by_service = {}
    for sid, start, end in rows:
        if sid not in known or start is None or (end is not None and end < start):
            continue
        by_service.setdefault(sid, []).append((start, end))
    far = dt.date(9999, 12, 31)
    for sid, covers in by_service.items():
        covers.sort(key=lambda c: (c[0], c[1] or far))
        cur = None
        for start, end in covers:
            e = end or far
            if cur and (start - cur[1]).days <= 1:
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out[(sid, cur[0], None if cur[1] == far else cur[1], cur[2])] += 1
                cur = [start, e, 1]
        out[(sid, cur[0], None if cur[1] == far else cur[1], cur[2])] += 1
    return out


day = st.dates(min_value=dt.date(2023, 11, 1), max_value=dt.date(2024, 3, 31))
assignment = st.tuples(st.integers(1, 4), st.one_of(st.none(), day), st.one_of(st.none(), day))


@settings(max_examples=30, deadline=None)
@given(rows=st.lists(assignment, max_size=25))
def test_coverage_periods_match_brute_force(spark, rows):
    services = spark.createDataFrame([(i, i, "A", "B", "ESCOLAR", None, 1, None) for i in (1, 2, 3)], SERVICES)
    assignments = spark.createDataFrame(rows, ASSIGNMENTS)
    got = multiset(stf.staffing_coverage_intervals(assignments, services))
    assert got == _brute_force_periods(rows, {1, 2, 3})


def test_conflicts_and_invalid_intervals(spark, edge):
    conflicts = {r["service_id"]: (r["open_assignments"], r["conflict"]) for r in stf.assistant_state_conflicts(edge.services, edge.assignments).collect()}
    assert conflicts == {1: (0, "assistant_without_open"), 5: (2, "open_without_assistant"), 12: (1, "open_without_assistant")}
    # Made-up assignment rows, each broken in one way.
    bad = spark.createDataFrame(
        [(3, dt.date(2025, 2, 1), dt.date(2025, 1, 1)), (3, None, None), (77, None, dt.date(2025, 1, 1)), (3, dt.date(2025, 1, 1), None)],
        ASSIGNMENTS,
    )
    got = multiset(stf.invalid_assignment_intervals(bad, edge.services), ["service_id", "problem"])
    assert got == Counter({(3, "ends_before_start"): 1, (3, "no_start"): 1, (77, "unknown_service"): 1})


def test_repeated_assignments_change_nothing(spark, edge):
    doubled = edge.assignments.unionByName(edge.assignments)
    a = stf.unstaffed_services(edge.services, edge.assignments, EDGE_AS_OF).collect()
    b = stf.unstaffed_services(edge.services, doubled, EDGE_AS_OF).collect()
    assert a == b


def test_assistant_workload(spark, edge):
    # Made-up: assistant 9 holds services 1 and a second, inactive one with an open assignment.
    extra_service = [(20, 120, "Ema", "Paz", "ESCOLAR", 9, 0, dt.date(2025, 1, 1))]
    services = edge.services.unionByName(spark.createDataFrame(extra_service, SERVICES))
    assignments = edge.assignments.unionByName(spark.createDataFrame([(20, dt.date(2025, 3, 1), None)], ASSIGNMENTS))
    got = [tuple(r) for r in stf.assistant_workload(services, assignments).collect()]
    assert got == [(9, 2, 1, 2, 1)]
