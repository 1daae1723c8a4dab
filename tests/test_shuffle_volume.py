"""Jobs leave rows out before a shuffle when these can't matter to the result."""

from __future__ import annotations

import datetime as dt

import pytest

from runwright.llm import decontaminate
from runwright.operators import remediate, triage


def shuffled_rows(df) -> list[int]:
    """How many rows each shuffle of a collected DataFrame wrote."""
    def walk(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from walk(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from walk(plan.plan())
        else:
            if kind == "ShuffleExchangeExec":
                yield plan.metrics().apply("shuffleRecordsWritten").value()
            children = plan.children()
            for i in range(children.size()):
                yield from walk(children.apply(i))
    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_flaky_failures_shuffle_no_steps_of_unrelated_runs(spark):
    day = dt.datetime(2026, 3, 1)
    at = lambda hours: day + dt.timedelta(hours=hours)
    runs = [(1, 7, "a", at(1)), (2, 7, "a", at(2)), (3, 7, "a", at(0)), (4, None, "a", at(3)), (5, 7, None, at(4)), (6, 7, None, at(5)),
            (7, 8, "b", at(1)), (8, 8, "b", at(1)), (9, 9, "c", None), (10, 9, "c", at(0))]
    steps = [(1, "failure", "test"), (2, "success", "test"), (2, "failure", "lint"), (3, "success", "lint"), (4, "success", "lint"),
             (5, "failure", "test"), (6, "success", "test"), (7, "failure", "push"), (8, "success", "push"), (9, "failure", "test"), (10, "success", "test"),
             (1, "failure", None), (2, "success", None), (99, "failure", "test")]
    others = [(i, i, "d", at(1)) for i in range(100, 200)]
    state = spark.createDataFrame(runs + others, "run_id long, repo_id long, head_sha string, started_at timestamp")
    run_steps = spark.createDataFrame(
        [(r, 1, i, "build", step, result, None) for i, (r, result, step) in enumerate(steps)]
        + [(r[0], 1, i, "build", f"step {i}", "success", None) for r in others for i in range(50)],
        "run_id long, job_no int, step_no int, job_name string, step_name string, step_conclusion string, error_text string")
    found = remediate.flaky_failures(state, run_steps, triage.with_classification)
    assert {(r.run_id, r.step_name, r.label) for r in found.collect()} == {
        (1, "test", "flaky_test"), (7, "push", "transient"), (9, "test", "flaky_test")}
    assert sum(n >= 5000 for n in shuffled_rows(found)) == 1  # all successful steps move only to meet their runs


LONG = [f"w{k}" for k in range(60)]
SHORT = [f"v{k}" for k in range(20)]


@pytest.mark.parametrize("broadcast_seeds", [decontaminate.BROADCAST_SEEDS, 0])
def test_leaks_shuffle_no_unrelated_texts(spark, monkeypatch, broadcast_seeds):
    monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", broadcast_seeds)
    texts = [(1, ["start", *LONG[20:], "end"]), (2, ["before"] * 90 + LONG[:40]), (3, [*SHORT[5:], *LONG[:35]]), (None, ["one", *SHORT]), (None, ["one", *SHORT]),
             (4, LONG[:9]), (5, [*LONG[:20], "cut", *LONG[20:]]), (5, SHORT[:11]), (6, SHORT[:7])]
    others = [(k, [f"x{k}"] * 20) for k in range(100, 400)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in texts + others] + [(7, None), (8, "")], "doc_id long, text string")
    # two texts of different length share an id, and one has none
    items = spark.createDataFrame([(1, " ".join(LONG)), (1, " ".join(SHORT)), (2, " ".join(SHORT)), (None, " ".join(SHORT)), (3, None)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items)
    assert {(r.doc_id, r.item_id, r.n_words, round(r.cover, 3), r.first_word) for r in found.collect()} == {
        (None, 1, 20, 1.0, 1), (None, 2, 20, 1.0, 1), (1, 1, 40, 0.667, 1), (2, 1, 40, 0.667, 90), (3, 1, 35, 0.583, 0), (3, 2, 15, 0.75, 0),
        (5, 1, 60, 1.0, 0), (5, 1, 11, 0.55, 0), (5, 2, 11, 0.55, 0)}
    if broadcast_seeds:
        assert max(shuffled_rows(found)) < len(others)
