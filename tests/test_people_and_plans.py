"""Reports on people, weekly summaries and rebalanced plans against plain Python over their inputs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sprintlens.functions.text import trim_space
from sprintlens.operators import people as P
from sprintlens.operators import week_sketches as K
from sprintlens.operators.finish_odds import finish_odds
from sprintlens.operators.history import snapshot_issues
from sprintlens.operators.rebalance import new_owners
from sprintlens.plans import jobs
from sprintlens.plans.person_reports import SEGMENTS, STATUS_TREES, TASKS, read_person_reports, write_person_reports
from sprintlens.plans.report import SprintReport
from sprintlens.sources.tables import read_table
from sprintlens.streaming.worklog_feed import current_logs_batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def near_names(files: dict[str, set], names: set[str]) -> set[tuple]:
    near = {(a, b, distance(a, b)) for a in names for b in names if a < b}
    return {(a, b, d, len(files[a]), len(files[b])) for a, b, d in near if d <= 2}


def test_misspelled_people(spark, tables):
    rows = read_table(spark, tables, "issue_rows").select("assignee", "source_path").distinct().collect()
    overrides = read_table(spark, tables, "cutoff_overrides").select("assignee").distinct().collect()
    files = defaultdict(set)
    for row in rows:
        files[row.assignee].add(row.source_path)
    names = {row.assignee for row in rows + overrides} - {None}
    got = [tuple(row) for row in jobs.misspelled_people(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == near_names(files, names)


def test_misspelled_short_and_accented_names(spark):
    names = ["", "a", "ab", "abc", "é", "ée", "Ana", "Aná", "ana ", "João", "Joao", "Jão", "𝒜na", "xyzw"]
    rows = spark.createDataFrame([(name, "one.csv") for name in [*names, *names]], "assignee string, source_path string")
    overrides = spark.createDataFrame([("Anna",), ("Ana",), (None,)], "assignee string")
    files = defaultdict(set, {name: {"one.csv"} for name in names})
    got = {tuple(row) for row in P.misspelled_people(rows, overrides).collect()}
    assert got == near_names(files, {*names, "Anna"})


def ranks(handed: dict[tuple[str, str], int]) -> dict[str, float]:
    people = sorted({person for pair in handed for person in pair})
    given = Counter()
    for (giver, _), n in handed.items():
        given[giver] += n
    rank = dict.fromkeys(people, 1 / len(people))
    for _ in range(300):
        idle = sum(rank[p] for p in people if not given[p])
        later = dict.fromkeys(people, (0.15 + 0.85 * idle) / len(people))
        for (giver, receiver), n in handed.items():
            later[receiver] += 0.85 * rank[giver] * n / given[giver]
        rank = later
    return rank


def test_handover_rank(spark, tables):
    periods = defaultdict(list)
    for row in jobs.issue_history(spark, tables).collect():
        periods[row.issue_key].append((row.valid_from, row.assignee))
    handed = Counter()
    for history in periods.values():
        names = [name for _, name in sorted(history, key=lambda period: period[0])]
        handed.update((a, b) for a, b in zip(names, names[1:]) if a is not None and b is not None and a != b)
    got = {row.person: row for row in jobs.handover_rank(spark, tables).collect()}
    expected = ranks(handed)
    assert {name: row["rank"] for name, row in got.items()} == pytest.approx(expected, rel=1e-4)
    assert sum(row.n_given for row in got.values()) == sum(row.n_received for row in got.values()) == sum(handed.values())


def test_handover_rank_with_dead_ends(spark):
    handed = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("d", "e"): 1, ("e", "d"): 5, ("f", "a"): 1}
    rows = spark.createDataFrame([(*pair, n) for pair, n in handed.items()], "giver string, receiver string, n long")
    assert {row.person: row["rank"] for row in P.handover_rank(rows).collect()} == pytest.approx(ranks(handed), rel=1e-4)
    assert P.handover_rank(rows.limit(0)).collect() == []


def fits_rank(value: int | None, seconds: list[int], share: float) -> bool:
    """Whether a value spans a rank at most 2 % away from the wanted one."""
    if not seconds:
        return value is None
    wanted, slack = math.ceil(share * len(seconds)), 0.02 * len(seconds)
    first = sum(s < value for s in seconds) + 1
    last = sum(s <= value for s in seconds)
    return value in seconds and first - slack <= wanted <= last + slack


def check_span(row, logs: list) -> None:
    seconds = [log.seconds for log in logs if log.seconds is not None]
    assert (row.n_logs, row.n_timed) == (len(logs), len(seconds))
    assert row.authors == pytest.approx(len({log.author for log in logs}), rel=0.05)
    assert fits_rank(row.p50_s, seconds, 0.5) and fits_rank(row.p90_s, seconds, 0.9)


def test_weekly_sketches(spark, tables):
    logs = current_logs_batch(read_table(spark, tables, "worklog_feed"))
    by_week = defaultdict(list)
    for log in logs.collect():
        by_week[log.started.date() - dt.timedelta(log.started.weekday())].append(log)
    got = {row.week: row for row in jobs.stored_weekly_sketches(spark, tables).collect()}
    assert got.keys() == by_week.keys()
    for week, row in got.items():
        check_span(row, [log for back in range(13) for log in by_week.get(week - dt.timedelta(7 * back), [])])
    first, last = min(by_week), sorted(by_week)[len(by_week) // 2]
    (row,) = K.span_of_weeks(K.weekly_sketches(logs), first, last).collect()
    check_span(row, [log for week, some in by_week.items() if week <= last for log in some])
    assert K.span_of_weeks(K.weekly_sketches(logs), dt.date(1990, 1, 1), dt.date(1990, 1, 8)).collect() == []


def test_weeks_without_durations(spark):
    rows = [("ana", dt.datetime(2025, 3, 5, 9), None), ("bea", dt.datetime(2025, 3, 9, 23), None), ("bea", dt.datetime(2025, 3, 10), 60)]
    logs = spark.createDataFrame(rows, "author string, started timestamp_ntz, seconds long")
    got = sorted(tuple(row) for row in K.trailing_weeks(K.weekly_sketches(logs)).collect())
    assert got == [(dt.date(2025, 3, 3), 2, 0, 2.0, None, None), (dt.date(2025, 3, 10), 3, 1, 2.0, 60, 60)]


def check_rebalanced(rows: list, people: dict[str, tuple[float, bool]]) -> int:
    """The laws of a rebalanced sprint; ``people`` holds capacity and whether they were overloaded. Returns the moves."""
    load, tolerance = Counter(), 1e-6
    for row in rows:
        load[row.new_owner] += row.estimate_h
    above = {name for name, (capacity, _) in people.items() if load[name] - capacity >= tolerance}
    takers = [name for name, (_, overloaded) in people.items() if not overloaded]
    moved = [row for row in rows if row.new_owner != row.owner]
    for row in moved:
        assert people[row.owner][1] and not people[row.new_owner][1] and row.new_owner not in above
        assert row.issue_key != "Review" and row.estimate_h > 0
        assert load[row.owner] + row.estimate_h - people[row.owner][0] >= tolerance
    for row in rows:
        if row.new_owner == row.owner and row.owner in above and row.issue_key != "Review" and row.estimate_h > 0:
            assert all(load[name] + row.estimate_h - people[name][0] >= tolerance for name in takers)
    return len(moved)


def test_rebalanced_plans(spark, tables):
    rows, people = defaultdict(list), defaultdict(dict)
    plan = jobs.clean_plan(spark, tables)
    got = jobs.rebalance_plan(spark, tables)
    assert sorted(map(tuple, got.select(plan.columns).collect())) == sorted(map(tuple, plan.collect()))
    for row in got.collect():
        rows[row.sprint_id].append(row)
    for row in jobs.person_overload(spark, tables).where("overloaded is not null").collect():
        people[row.sprint_id][row.person] = (row.capacity_h, row.overloaded)
    assert sum(check_rebalanced(some, people[sprint]) for sprint, some in rows.items()) > 0


def test_rebalancing_random_sprints():
    import random

    dice = random.Random(5)
    for _ in range(300):
        names = [f"p{i}" for i in range(dice.randint(1, 6))]
        tasks = [(i, dice.choice(["Review", "K-1", "K-2"]), dice.choice(names), dice.choice([0, -1, 1, 2, 2.5, 4, 8])) for i in range(dice.randint(1, 25))]
        plan = pd.DataFrame(tasks, columns=["plan_pos", "issue_key", "owner", "estimate_h"]).astype({"estimate_h": float})
        planned = plan.groupby("owner")["estimate_h"].sum()
        people = {name: (float(dice.randint(0, 20)), float(planned.get(name, 0))) for name in names}
        sheet = pd.DataFrame(
            [(name, load, capacity, load - capacity >= 1e-6) for name, (capacity, load) in people.items()],
            columns=["person", "planned_h", "capacity_h", "overloaded"],
        )
        check_rebalanced(list(new_owners(plan, sheet).itertuples()), {r.person: (r.capacity_h, r.overloaded) for r in sheet.itertuples()})


def test_hours_by_worker(spark, tables):
    report = SprintReport(spark, tables)
    logs = report.sprint_logs.select("sprint_id", P.report_name("assignee").alias("assignee"), "author", "seconds")
    on_issues = defaultdict(Counter)
    expected = defaultdict(lambda: [0, 0])
    names = {row.assignee: row.name for row in logs.select("assignee", trim_space("assignee").alias("name")).distinct().collect()}
    for row in logs.collect():
        expected[row.sprint_id, row.assignee, row.author][0] += 1
        expected[row.sprint_id, row.assignee, row.author][1] += row.seconds
        on_issues[row.author][names[row.assignee]] += 1
    workers = {
        account: min(((-n, name) for name, n in counts.items() if name != "Time"), default=(0, None))[1] for account, counts in on_issues.items()
    }
    got = jobs.hours_by_worker(spark, tables).collect()
    assert len(got) == len(expected)
    for row in got:
        n_logs, seconds = expected[row.sprint_id, row.assignee, row.account]
        worker = workers[row.account]
        assert (row.n_logs, row.worker, row.own_work) == (n_logs, worker, worker is not None and worker == names[row.assignee])
        assert row.hours == pytest.approx(seconds / 3600)


def test_person_reports(spark, tables, scratch_dir):
    report = SprintReport(spark, tables)
    write_person_reports(report, scratch_dir)
    written = read_person_reports(spark, scratch_dir)
    tasks = written[TASKS].collect()
    issues = jobs.assignee_issues(spark, tables)
    key = ["sprint_id", "fragment", "subject_pos", "issue_key"]
    assert sorted(tuple(row[c] for c in key) for row in tasks) == sorted(map(tuple, issues.select(key).collect()))
    done = Counter((row.sprint_id, row.fragment) for row in tasks if row.status == "Done")
    trees = defaultdict(dict)
    for row in written[STATUS_TREES].collect():
        trees[row.sprint_id, row.fragment][row.label] = row
    assert trees.keys() == {(row.sprint_id, row.fragment) for row in jobs.resolve_assignee(spark, tables).collect()}
    for (sprint, fragment), tree in trees.items():
        assert len(tree) == 6 and tree["Done"].n == done[sprint, fragment]
        for parent in (f"{fragment} - N° tasks", "Not Done"):
            assert tree[parent].n == sum(row.n for row in tree.values() if row.parent == parent)
    sprint, fragment = min(trees)
    for name, table in read_person_reports(spark, scratch_dir, sprint, fragment).items():
        own = (F.col("sprint_id") == sprint) & (F.col("fragment") == fragment)
        assert sorted(table.collect(), key=repr) == sorted(written[name].where(own).collect(), key=repr) != []
    assert written[SEGMENTS].count() == jobs.timeline_segments(spark, tables).count()


def test_finish_odds(spark, tables):
    got = jobs.finish_odds(spark, tables).collect()
    last = {row.sprint_id: row for row in jobs.SprintReport(spark, tables).current_exports.collect()}
    done = {(r.sprint_id, r.issue_key) for r in snapshot_issues(read_table(spark, tables, "issue_rows")).collect()
            if r.source_path == last[r.sprint_id].source_path and r.status == "Done"}
    keys = {(row.source_path, row.issue_key) for row in got}
    assert len(keys) == len(got) == snapshot_issues(read_table(spark, tables, "issue_rows")).where("status <> 'Done'").count()
    settled = min(row.snapshot_date for row in last.values())
    judged = []
    for row in got:
        final = row.source_path == last[row.sprint_id].source_path
        assert row.finished == (None if final else (row.sprint_id, row.issue_key) in done)
        assert 0 <= row.p_done <= 1 and (settled < row.snapshot_date or row.p_done == 0.5)
        if not final and settled < row.snapshot_date:
            judged.append((row.p_done, row.finished))
    share = sum(finished for _, finished in judged) / len(judged)
    error = sum((p - finished) ** 2 for p, finished in judged) / len(judged)
    assert len(judged) < 5000 or error <= 0.9 * share * (1 - share), (error, share)


def test_odds_learn_from_settled_sprints_only(spark):
    day = dt.date(2025, 3, 1)
    rows = [("a", f"K-{i}", "To Do", day, 0, i % 4 == 0, day + dt.timedelta(9)) for i in range(40)]
    rows += [("b", "L-1", "To Do", day + dt.timedelta(after), 0, None, day + dt.timedelta(30)) for after in (9, 10)]
    issues = spark.createDataFrame(
        [(s, s, d, k, status, f, n, end) for s, k, status, d, n, f, end in rows],
        "source_path string, sprint_id string, snapshot_date date, issue_key string, status string, finished boolean, day int, settled_on date",
    )
    odds = {row.snapshot_date: row.p_done for row in finish_odds(issues).where("sprint_id = 'b'").collect()}
    assert odds == pytest.approx({day + dt.timedelta(9): 0.5, day + dt.timedelta(10): (10 + 20 * 11 / 42) / 60})
