"""A plan that fits: tasks move from people above their capacity to people with free hours."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.operators.analytics import HOURS_TOLERANCE
from sprintlens.operators.timeline import REVIEW_TASK


def new_owners(plan: pd.DataFrame, people: pd.DataFrame) -> pd.DataFrame:
    """One sprint's plan with ``new_owner``.

    Each overloaded person's tasks are offered from the largest down, each to whoever
    has most free hours, until the person fits. Tasks that need not have moved then go
    back, which can free hours for others, so people still above capacity get another turn.
    """
    plan = plan.sort_values("plan_pos").reset_index(drop=True)
    hours, owner = plan["estimate_h"].tolist(), plan["owner"].tolist()
    now = list(owner)
    free = {p.person: p.capacity_h - p.planned_h for p in people.itertuples() if not p.overloaded}
    excess = {p.person: p.planned_h - p.capacity_h for p in people.itertuples() if p.overloaded}
    movable: dict[str, list[int]] = {name: [] for name in excess}
    for task, name in enumerate(owner):
        if name in excess and plan["issue_key"][task] != REVIEW_TASK and hours[task] > 0:
            movable[name].append(task)
    for tasks in movable.values():
        tasks.sort(key=lambda task: (-hours[task], task))

    waiting = sorted(excess)
    while waiting and free:
        fitted = []
        for name in waiting:
            for task in movable[name]:
                if excess[name] < HOURS_TOLERANCE:
                    break
                taker = max(free, key=lambda person: (free[person], person))
                if now[task] == name and hours[task] - free[taker] < HOURS_TOLERANCE:
                    now[task] = taker
                    free[taker] -= hours[task]
                    excess[name] -= hours[task]
            if excess[name] < HOURS_TOLERANCE:
                fitted.append(name)
                for task in movable[name]:
                    if now[task] != name and excess[name] + hours[task] < HOURS_TOLERANCE:
                        free[now[task]] += hours[task]
                        excess[name] += hours[task]
                        now[task] = name
        if not fitted:
            break
        waiting = [name for name in waiting if name not in fitted]
    return plan.assign(new_owner=now)


def rebalance_plan(plan: DataFrame, overload: DataFrame) -> DataFrame:
    """Every plan row with the person who should do the task; sprints without overloaded people keep their plan.

    Only sprints with somebody above capacity are worked on, each in one task: a sprint's plan is one sheet.
    """
    columns = ["sprint_id", "plan_pos", "issue_key", "owner", "estimate_h"]
    plan = plan.select(*columns)
    crowded = overload.where("overloaded").select("sprint_id").distinct()
    people = (
        overload.where("overloaded is not null")  # nobody's load is judged without a capacity
        .join(crowded, "sprint_id", "left_semi")
        .select("sprint_id", "person", "planned_h", "capacity_h", "overloaded")
    )
    changed = (
        plan.join(crowded, "sprint_id", "left_semi")
        .groupBy("sprint_id")
        .cogroup(people.groupBy("sprint_id"))
        .applyInPandas(
            lambda rows, names: new_owners(rows, names)[[*columns, "new_owner"]],
            "sprint_id string, plan_pos long, issue_key string, owner string, estimate_h double, new_owner string",
        )
    )
    return changed.unionByName(plan.join(crowded, "sprint_id", "left_anti").withColumn("new_owner", F.col("owner")))
