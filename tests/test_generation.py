"""Generated workflows: every variant parses, validates, and renders exactly the planned steps."""

from __future__ import annotations

import pytest
import yaml

from runwright.operators import generate as G
from runwright.plans import fleet
from tests.conftest import data_dir
from tests.test_audit_rules import expected


def test_every_template_variant_validates(spark):
    rows = []
    for i, template in enumerate(G.TEMPLATES):
        for lint in (False, True):
            for tests in (False, True):
                family = template.split("-")[0]
                rows.append((i * 4 + lint * 2 + tests, "demo'repo", "feature/x", template, family,
                             lint, tests, "3.10"))
    df = spark.createDataFrame(rows, "workflow_id long, name string, branch string, template string, "
                                     "family string, has_linter boolean, has_tests boolean, "
                                     "language_version string")
    out = df.select("workflow_id", "template", "has_linter", "has_tests", G.render_workflow(
        *[df[c] for c in ["name", "branch", "template", "family", "has_linter", "has_tests",
                          "language_version"]]).alias("content")).collect()
    assert len({r.template for r in out}) == 9
    for r in out:
        e = expected(r.content)
        assert e["syntax_ok"] and e["errors"] == 0 and e["security"] == 0, r.template
        doc = yaml.safe_load(r.content)
        assert doc["name"] == "CI - demo'repo"
        assert doc["on"]["push"]["branches"] == ["feature/x"]
        steps = [s["name"] for s in doc["jobs"]["ci"]["steps"]]
        assert steps[0] == "Checkout code"
        assert any("Lint" in s for s in steps) == r.has_linter
        if r.template.startswith("python"):
            assert doc["jobs"]["ci"]["steps"][1]["with"]["python-version"] == "3.10"
            assert doc["jobs"]["ci"]["strategy"]["matrix"]["python-version"] == ["3.9", "3.10", "3.11", "3.12"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_generated_workflows_follow_the_plan(spark, folder):
    d = data_dir(folder)
    wf = {r.repo_id: r for r in fleet.generate_workflows(spark, d).collect()}
    plan = {}
    for r in fleet.plan_steps(spark, d).collect():
        plan.setdefault(r.repo_id, []).append((r.step_no, r.step_name))
    assert set(wf) == set(plan)
    for repo, r in wf.items():
        doc = yaml.safe_load(r.content)
        assert [s["name"] for s in doc["jobs"]["ci"]["steps"]] == [n for _i, n in sorted(plan[repo])]
        e = expected(r.content)
        assert e["errors"] == 0 and e["security"] == 0, repo
        assert r.confidence in (0.95, 0.85)
