"""Audit rules against a direct Python evaluation of the same rules.

The workflow documents below are made up for the test, including the
inline credentials, which are fake.
"""

from __future__ import annotations

import re

import pytest
import yaml

from runwright.operators import audit as A
from tests.conftest import data_dir

DOCS = {
    1: "name: CI\n'on': [push]\njobs:\n  ci:\n    runs-on: ubuntu-latest\n    timeout-minutes: 5\n"
       "    steps:\n    - uses: actions/cache@v4\n    - run: make\n",
    2: "on: push\njobs:\n  build:\n    runs-on: x\n    steps:\n    - run: ./gradlew build\n",
    3: "name: no jobs\non: push\n",
    4: "on: push\njobs: {}\n",
    5: "on: push\njobs:\n  a: just a string\n  b:\n    steps: []\n  c:\n    runs-on: x\n    steps:\n",
    6: "jobs:\n  m:\n    runs-on: x\n    strategy:\n      matrix:\n        os: [a, b, c]\n        v: [1, 2, 3, 4]\n"
       "        include: [{x: 1}]\n    steps:\n    - run: echo\n",
    7: "on: push\njobs:\n  w:\n    runs-on: x\n    permissions:\n      contents: write\n      packages: read\n"
       "      issues: write\n    steps:\n    - run: echo\n",
    8: "on: [push\njobs: broken",
    9: "",
    10: "- a\n- b\n",
    11: "on: push\r\njobs:\r\n  ci:\r\n    runs-on: x\r\n    steps:\r\n    - run: curl | bash\r\n",
    12: "# commentaire non-ASCII: été\non: push\njobs:\n  ci:\n    runs-on: x\n    steps:\n"
        "    - uses: actions/github-script@v7\n    - run: eval $CMD\n",
    13: "on: push\njobs:\n  ci:\n    runs-on: x\n    env:\n      TOKEN: abcdefghijklmnopqrstuvwxyz0123\n"
        "    steps:\n    - run: echo ghp_" + "a" * 36 + "\n",
    14: "on: push\njobs:\n  ci:\n    runs-on: x\n    steps:\n    - run: wget http://x | sh\n"
        "    - run: echo $(curl -s http://x)\n",
    15: "on: push\njobs: [1, 2]\n",
    16: "on: push\njobs:\n  ci:\n    runs-on: x\n    timeout-minutes:\n    steps: not-a-list\n",
    17: "x" * 10241,
}

SECRETS = [r"""(?i)(password|token|key|secret)\s*[:=]\s*["']?[\w\-/+]{20,}["']?""",
           r"(?i)ghp_[a-zA-Z0-9]{36}", r"(?i)github_pat_[a-zA-Z0-9]{22}_[a-zA-Z0-9]{59}"]
ACTIONS = ["uses:.*actions/github-script@.*", "uses:.*crazy-max/ghaction-github-runtime@.*"]
COMMANDS = ["curl | bash", "wget | sh", "rm -rf /"]
SHELL = [r"eval\s+\$", r"\$\([^)]*curl[^)]*\)", r"wget.*\|.*sh"]


def _jobs_write(text: str) -> int:
    """Jobs granting contents or packages write, for documents that parse (else 0)."""
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError:
        return 0
    jobs = doc.get("jobs") if isinstance(doc, dict) else None
    if not isinstance(jobs, dict):
        return 0
    return sum(1 for j in jobs.values() if isinstance(j, dict) and isinstance(j.get("permissions"), dict)
               and any(j["permissions"].get(k) == "write" for k in ("contents", "packages")))


def expected(text: str) -> dict:
    """The audit of one document, evaluated directly in Python."""
    errors = 1 if len(text) > 10240 else 0
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError:
        return {"syntax_ok": False, "errors": errors + 1, "security": 0, "warnings": 0, "structure": []}
    d = doc if isinstance(doc, dict) else {}
    structure = []
    if "on" not in d and True not in d:
        structure.append(("no_trigger", None))
    jobs = d.get("jobs")
    mapping_jobs = {}
    if "jobs" not in d or jobs is None:
        structure.append(("no_jobs", None))
    elif not isinstance(jobs, dict) or not jobs:
        structure.append(("empty_jobs", None))
    else:
        for name, job in jobs.items():
            if not isinstance(job, dict):
                structure.append(("job_not_mapping", str(name)))
                continue
            mapping_jobs[str(name)] = job
            if "runs-on" not in job:
                structure.append(("no_runs_on", str(name)))
            if "steps" not in job:
                structure.append(("no_steps", str(name)))
            elif not isinstance(job["steps"], list) or not job["steps"]:
                structure.append(("bad_steps", str(name)))
    security = sum(bool(re.search(p, text)) for p in SECRETS)
    security += sum(bool(re.search(p, text)) for p in ACTIONS)
    security += sum(c in text for c in COMMANDS)
    security += sum(bool(re.search(p, text)) for p in SHELL)
    warnings = 0
    for job in mapping_jobs.values():
        perms = job.get("permissions")
        if isinstance(perms, dict) and any(perms.get(k) == "write" for k in ("contents", "packages")):
            security += 1
        steps = job.get("steps") if isinstance(job.get("steps"), list) else []
        if not any(isinstance(s, dict) and isinstance(s.get("uses"), str)
                   and s["uses"].startswith("actions/cache") for s in steps):
            warnings += 1
        if "timeout-minutes" not in job:
            warnings += 1
        strategy = job.get("strategy")
        matrix = strategy.get("matrix") if isinstance(strategy, dict) else None
        if isinstance(matrix, dict):
            n = 1
            for v in matrix.values():
                if isinstance(v, list):
                    n *= len(v)
            warnings += n > 10
    return {"syntax_ok": True, "errors": errors + len(structure), "security": security,
            "warnings": warnings, "structure": structure}


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(k, 1, ".github/workflows/ci.yml", v, 0.9) for k, v in DOCS.items()]
    wf = spark.createDataFrame(rows, "workflow_id long, repo_id long, path string, content string, "
                                     "confidence double")
    return A.parse_workflows(wf).cache()


def test_verdicts_match_direct_evaluation(parsed):
    got = {r.workflow_id: r for r in A.audit_workflows(parsed).collect()}
    for k, text in DOCS.items():
        e = expected(text)
        g = got[k]
        assert g.syntax_ok == e["syntax_ok"], k
        assert g.errors == e["errors"], k
        assert g.security_issues == e["security"], k
        assert g.warnings == e["warnings"], k
        assert g.is_valid == (e["errors"] == 0 and e["security"] == 0), k


def test_structure_errors_in_order(parsed):
    rows = A.check_structure(parsed).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.workflow_id, r.ordinal)):
        got.setdefault(r.workflow_id, []).append((r.rule_id, r.job_name))
    for k, text in DOCS.items():
        e = expected(text)
        if e["syntax_ok"]:
            assert got.get(k, []) == e["structure"], k


def test_bare_on_is_reported(parsed):
    rows = {r.workflow_id: r.on_is_bare for r in A.audit_workflows(parsed).collect()}
    assert rows[2] is True and rows[1] is False and rows[8] is None


def test_secret_text_never_copied(parsed):
    f = A.findings(parsed).where("workflow_id = 13").collect()
    assert f and all("abcdefghij" not in (r.detail or "") and "ghp_" not in (r.detail or "") for r in f)


def test_malformed_documents_never_fail(spark):
    wf = spark.read.parquet(data_dir("odd") + "/workflows.parquet")
    assert A.audit_workflows(A.parse_workflows(wf)).count() == wf.count()


def test_corpus_matches_direct_evaluation(spark):
    wf = spark.read.parquet(data_dir("sf0.01") + "/workflows.parquet")
    got = {r.workflow_id: r for r in A.audit_workflows(A.parse_workflows(wf)).collect()}
    for r in wf.select("workflow_id", "content").collect():
        e = expected(r.content)
        g = got[r.workflow_id]
        assert (g.syntax_ok, g.errors, g.security_issues, g.warnings) == \
            (e["syntax_ok"], e["errors"], e["security"], e["warnings"]), r.workflow_id
