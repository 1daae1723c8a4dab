"""Reference SQL (DuckDB, tables registered as views under their names) for
the run and triage jobs in :mod:`runwright.plans.runs`.  Tests compare each
job with the statement here."""

from runwright.functions import rules

RUN_STATE = """runs AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY updated_at DESC, event_id DESC) AS rn_
    FROM run_events) WHERE rn_ = 1)"""

LATEST_STEPS = """latest_jobs AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) AS rn_
    FROM run_jobs) WHERE rn_ = 1),
job_rows AS (
  SELECT run_id, UNNEST(jobs) AS job, UNNEST(range(1, len(jobs) + 1)) AS job_no
  FROM latest_jobs WHERE jobs IS NOT NULL),
steps AS (
  SELECT run_id, CAST(job_no AS INTEGER) AS job_no, job.name AS job_name,
         job.conclusion AS job_conclusion, UNNEST(job.steps) AS step,
         CAST(UNNEST(range(1, len(job.steps) + 1)) AS INTEGER) AS step_no
  FROM job_rows WHERE job IS NOT NULL AND job.steps IS NOT NULL)"""

FAILURES = f"""{RUN_STATE},
{LATEST_STEPS},
failed AS (SELECT run_id, repo_id FROM runs WHERE status = 'completed' AND conclusion = 'failure'),
failed_steps AS (
  SELECT s.run_id, s.job_no, s.step_no, s.job_name, s.step.name AS step_name,
         CASE WHEN s.step.error_text IS NOT NULL AND s.step.error_text <> '' THEN s.step.error_text
              ELSE 'Step ''' || s.step.name || ''' failed with conclusion: failure' END AS error_message,
         s.step.error_text AS error_text
  FROM steps s JOIN failed f USING (run_id)
  WHERE s.job_conclusion = 'failure' AND s.step.conclusion = 'failure'),
placeholders AS (
  SELECT run_id, CAST(NULL AS INTEGER) AS job_no, CAST(NULL AS INTEGER) AS step_no,
         'unknown' AS job_name, 'unknown' AS step_name,
         'Workflow failed but no specific error detected' AS error_message,
         'unknown' AS failure_type, 0.3 AS confidence
  FROM failed WHERE run_id NOT IN (SELECT run_id FROM failed_steps))"""


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _classify(name: str, message: str) -> tuple[str, str]:
    t = f"lower({name} || ' ' || {message})"
    ftype, conf = ["CASE"], ["CASE"]
    for failure_type, patterns in rules.FAILURE_PATTERNS:
        cond = f"regexp_matches({t}, {_sql_text('|'.join(f'(?:{p})' for p in patterns))})"
        ftype.append(f"WHEN {cond} THEN '{failure_type}'")
        conf.append(f"WHEN {cond} THEN 0.8")
    for keywords, failure_type in rules.STEP_NAME_KEYWORDS:
        cond = " OR ".join(f"contains(lower({name}), '{k}')" for k in keywords)
        ftype.append(f"WHEN {cond} THEN '{failure_type}'")
        conf.append(f"WHEN {cond} THEN 0.6")
    return " ".join(ftype) + " ELSE 'unknown' END", " ".join(conf) + " ELSE 0.3 END"


_FT, _FC = _classify("step_name", "error_message")

ALL_FAILURES = f"""{FAILURES},
all_failures AS (
  SELECT run_id, job_no, step_no, job_name, step_name, error_message,
         {_FT} AS failure_type, {_FC} AS confidence
  FROM failed_steps
  UNION ALL SELECT * FROM placeholders),
primary_failures AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY job_no NULLS LAST, step_no NULLS LAST) AS rn_
    FROM all_failures) WHERE rn_ = 1)"""


def _priority(t: str, failure_type: str) -> str:
    parts = ["CASE"]
    for priority, _n, patterns, _f, _c in rules.HEALING_STRATEGIES:
        cond = " OR ".join(f"contains({t}, {_sql_text(p)})" for p in patterns)
        parts.append(f"WHEN {cond} THEN {priority}")
    parts.append(f"WHEN {failure_type} = 'build_error' AND contains({t}, 'gradle') THEN 7")
    parts.append(f"WHEN {failure_type} = 'test_failure' THEN 8 ELSE 9 END")
    return " ".join(parts)


def _substring_rule(t: str) -> str:
    return " OR ".join(f"contains({t}, {_sql_text(p)})"
                       for _pr, _n, patterns, _f, _c in rules.HEALING_STRATEGIES for p in patterns)


_STRATEGY_TABLE = " UNION ALL ".join(
    f"SELECT {p} AS priority, '{n}' AS strategy, '{f}' AS fix_type, {c} AS strategy_confidence"
    for p, n, _pats, f, c in rules.HEALING_STRATEGIES)
_STRATEGY_TABLE += "".join(
    f" UNION ALL SELECT {p}, '{n}', '{f}', {c}"
    for p, n, f, c in [rules.GRADLE_FALLBACK, rules.TEST_FALLBACK, rules.MODEL_FALLBACK])

EXCERPTS = """latest_logs AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, job_name ORDER BY fetched_at DESC) AS rn_
    FROM run_logs) WHERE rn_ = 1),
excerpts AS (
  SELECT run_id, job_name, CAST(len(pieces) AS INTEGER) AS lines,
         substring(array_to_string(list_slice(pieces, greatest(len(pieces) - 99, 1), len(pieces)), chr(10)), 1, 2000) AS excerpt
  FROM (SELECT run_id, job_name, string_split(log_text, chr(10)) AS pieces FROM latest_logs))"""

WITH_EXCERPTS = f"""{ALL_FAILURES},
{EXCERPTS},
pe AS (
  SELECT p.*, coalesce(e.excerpt, '') AS excerpt,
         lower(p.step_name || ' ' || p.error_message || ' ' || coalesce(e.excerpt, '')) AS t
  FROM primary_failures p LEFT JOIN excerpts e USING (run_id, job_name))"""

LATEST_FIVE_RUNS_PER_REPO = f"""WITH {RUN_STATE}
SELECT repo_id, CAST(rank AS INTEGER) AS rank, run_id, head_branch, created_at, status, conclusion
FROM (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, run_id DESC) AS rank
      FROM runs) WHERE rank <= 5"""

ROUTE_BY_CONCLUSION = f"""WITH {RUN_STATE}
SELECT run_id, status, conclusion,
       CASE WHEN conclusion IN ('success', 'cancelled', 'skipped') THEN 'complete'
            WHEN conclusion = 'failure' THEN 'diagnose' ELSE 'fail' END AS route
FROM runs"""

DAILY_RUN_METRICS = f"""WITH {RUN_STATE}
SELECT repo_id, day, runs, completed, failures,
       CASE WHEN completed > 0 THEN failures / completed END AS failure_rate, avg_duration_seconds
FROM (SELECT repo_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS runs,
             count(*) FILTER (WHERE status = 'completed') AS completed,
             count(*) FILTER (WHERE conclusion = 'failure') AS failures,
             sum(epoch_us(updated_at) - epoch_us(created_at)) FILTER (WHERE status = 'completed')
               / count(*) FILTER (WHERE status = 'completed') / 1e6 AS avg_duration_seconds
      FROM runs GROUP BY 1, 2)"""

FAILED_RUN_TO_NEXT_GREEN = f"""WITH {RUN_STATE},
f AS (SELECT * FROM runs WHERE conclusion = 'failure'),
cand AS (
  SELECT f.run_id, s.run_id AS green_run_id,
         (epoch_us(s.created_at) - epoch_us(f.created_at)) / 1e6 AS seconds_to_green,
         row_number() OVER (PARTITION BY f.run_id ORDER BY s.created_at, s.run_id) AS rn
  FROM f JOIN runs s ON s.conclusion = 'success' AND s.repo_id = f.repo_id
   AND s.head_branch = f.head_branch AND s.created_at > f.created_at)
SELECT f.run_id, f.repo_id, f.head_branch, c.green_run_id, c.seconds_to_green
FROM f LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (run_id)"""

FAILURE_STREAK_PAUSES = f"""WITH {RUN_STATE},
r AS (SELECT repo_id, run_id, updated_at AS done_at, conclusion = 'success' AS ok FROM runs
      WHERE status = 'completed' AND conclusion IN ('success', 'failure')),
s AS (SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY repo_id ORDER BY done_at, run_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM r),
f AS (SELECT *, row_number() OVER (PARTITION BY repo_id, streak ORDER BY done_at, run_id) AS pos
      FROM s WHERE NOT ok)
SELECT repo_id, max(CASE WHEN pos = 5 THEN done_at END) AS paused_from,
       max(done_at) + INTERVAL 1 HOUR AS paused_until, CAST(count(*) AS INTEGER) AS failures
FROM f GROUP BY repo_id, streak HAVING count(*) >= 5"""

GREEN_RED_INTERVALS = f"""WITH {RUN_STATE},
r AS (SELECT repo_id, head_branch, run_id, updated_at AS done_at,
             CASE WHEN conclusion = 'success' THEN 'green' ELSE 'red' END AS health
      FROM runs WHERE status = 'completed' AND conclusion IN ('success', 'failure')
       AND repo_id IS NOT NULL AND head_branch IS NOT NULL),
f AS (SELECT *, CASE WHEN health = lag(health) OVER (PARTITION BY repo_id, head_branch
                                                     ORDER BY done_at, run_id)
                     THEN 0 ELSE 1 END AS flip FROM r),
g AS (SELECT *, sum(flip) OVER (PARTITION BY repo_id, head_branch ORDER BY done_at, run_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM f),
s AS (SELECT repo_id, head_branch, streak, any_value(health) AS health, min(done_at) AS started_at,
             count(*) AS runs, list(run_id ORDER BY done_at, run_id)[1] AS first_run_id,
             list(run_id ORDER BY done_at DESC, run_id DESC)[1] AS last_run_id
      FROM g GROUP BY repo_id, head_branch, streak),
e AS (SELECT *, lead(started_at) OVER (PARTITION BY repo_id, head_branch ORDER BY streak) AS ended_at
      FROM s)
SELECT repo_id, head_branch, health, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       runs, first_run_id, last_run_id
FROM e"""

FAILING_REPOS_PER_DAY = f"""WITH {RUN_STATE}
SELECT CAST(updated_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT repo_id) AS DOUBLE) AS failing_repos_est
FROM runs WHERE conclusion = 'failure' GROUP BY 1"""

COMMIT_TO_TRIGGERED_RUN = f"""WITH {RUN_STATE},
c AS (SELECT DISTINCT repo_id, commit_sha, branch_name, committed_at FROM commits),
cand AS (
  SELECT c.repo_id, c.commit_sha, r.run_id, r.created_at,
         row_number() OVER (PARTITION BY c.repo_id, c.commit_sha ORDER BY r.created_at, r.run_id) AS rn
  FROM c JOIN runs r ON r.repo_id = c.repo_id AND r.head_branch = c.branch_name
   AND r.created_at >= c.committed_at AND r.created_at <= c.committed_at + INTERVAL 300 SECOND)
SELECT c.repo_id, c.commit_sha, m.run_id, m.created_at AS run_started_at, m.run_id IS NOT NULL AS found
FROM (SELECT DISTINCT repo_id, commit_sha FROM c) c
LEFT JOIN (SELECT * FROM cand WHERE rn = 1) m USING (repo_id, commit_sha)"""

WEEKLY_STEP_FAILURES = f"""WITH {RUN_STATE},
{LATEST_STEPS}
SELECT job_name, step_name, week, occurrences, failures, failures / occurrences AS failure_rate
FROM (SELECT s.job_name, s.step.name AS step_name,
             CAST(date_trunc('week', r.created_at AT TIME ZONE 'UTC') AS DATE) AS week,
             count(*) AS occurrences, count(*) FILTER (WHERE s.step.conclusion = 'failure') AS failures
      FROM steps s JOIN runs r USING (run_id) GROUP BY 1, 2, 3)"""

NORMALISED_RUN_EVENTS = """SELECT DISTINCT event_id, run_id, repo_id, workflow_id, run_number, head_branch, head_sha,
       status, conclusion, html_url, created_at AS started_at,
       CASE WHEN status = 'completed' THEN updated_at END AS completed_at, updated_at
FROM run_events"""

RUN_EVENT_CONTRACT = """SELECT event_id, run_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT DISTINCT event_id, run_id,
    list_sort(list_filter([
      CASE WHEN status IS NULL OR status NOT IN ('queued', 'in_progress', 'completed') THEN 'status_domain' END,
      CASE WHEN conclusion IS NOT NULL AND conclusion NOT IN ('success', 'failure', 'cancelled', 'skipped') THEN 'conclusion_domain' END,
      CASE WHEN conclusion IS NOT NULL AND coalesce(status, '') <> 'completed' THEN 'conclusion_early' END,
      CASE WHEN updated_at < created_at THEN 'time_order' END], lambda x: x IS NOT NULL)) AS reasons
  FROM run_events)"""

LOGS_WITHIN_30_DAYS = """SELECT run_id, job_name, fetched_at, log_text FROM run_logs
WHERE fetched_at >= (SELECT max(fetched_at) FROM run_logs) - INTERVAL 720 HOUR
  AND fetched_at <= (SELECT max(fetched_at) FROM run_logs)"""

CLEAN_FILE_SNAPSHOT = """SELECT DISTINCT repo_id, ref, path, content, size_bytes FROM repo_files WHERE kind = 'file'"""

FAILED_STEP_MESSAGES = f"""WITH {FAILURES}
SELECT run_id, job_no, step_no, job_name, step_name, error_message FROM failed_steps"""

PLACEHOLDER_FAILURES = f"""WITH {FAILURES}
SELECT run_id, job_name, step_name, error_message, failure_type, confidence FROM placeholders"""

FAILURE_TYPES = f"""WITH {ALL_FAILURES}
SELECT run_id, job_no, step_no, step_name, failure_type, confidence FROM all_failures"""

_CAUSE = " ".join(
    ["CASE WHEN job_no IS NULL THEN NULL",
     f"WHEN failure_type = 'build_error' AND contains(lower(step_name), 'gradlew') THEN {_sql_text(rules.GRADLEW_ROOT_CAUSE)}"]
    + [f"WHEN failure_type = '{k}' THEN {_sql_text(v)}" for k, v in rules.ROOT_CAUSES.items()]
    + ["END"])

FAILURE_ROOT_CAUSES = f"""WITH {ALL_FAILURES}
SELECT run_id, job_no, step_no, failure_type, {_CAUSE} AS root_cause FROM all_failures"""

RUN_HEALABILITY = f"""WITH {ALL_FAILURES}
SELECT run_id, CAST(count(*) AS INTEGER) AS failures, count(*) > 0 AS healable,
       bool_or(confidence > 0.3 AND failure_type NOT IN ('secret_error', 'transient', 'flaky_test')) AS confidently_healable
FROM all_failures GROUP BY run_id"""

FIRST_FAILURE_PER_RUN = f"""WITH {ALL_FAILURES}
SELECT run_id, job_no, step_no, job_name, step_name, error_message, failure_type, confidence
FROM primary_failures"""

JOB_LOG_EXCERPTS = f"""WITH {EXCERPTS}
SELECT run_id, job_name, lines, excerpt FROM excerpts"""

HEALING_STRATEGY_PER_RUN = f"""WITH {WITH_EXCERPTS},
chosen AS (SELECT run_id, {_priority('t', 'failure_type')} AS priority FROM pe),
strategy_table AS ({_STRATEGY_TABLE})
SELECT run_id, priority, strategy, fix_type, strategy_confidence
FROM chosen JOIN strategy_table USING (priority)"""

UNCOVERED_FAILURES = f"""WITH {WITH_EXCERPTS}
SELECT run_id, failure_type, concat_ws('; ',
    CASE WHEN length(excerpt) < 20 THEN 'log excerpt too short' END,
    CASE WHEN failure_type = 'unknown' THEN 'failure type unknown' END,
    CASE WHEN contains(t, 'test') AND contains(t, 'failed') THEN 'test failure without a matching rule'
         WHEN contains(t, 'build') THEN 'build failure without a matching rule'
         WHEN contains(t, 'permission') OR contains(t, 'denied') THEN 'permission problem without a matching rule'
         ELSE 'unrecognised error' END) AS reasons
FROM pe WHERE NOT ({_substring_rule('t')})"""

FAILURES_BY_TYPE_AND_STRATEGY = f"""WITH {ALL_FAILURES},
pt AS (SELECT p.*, lower(p.step_name || ' ' || p.error_message || ' ') AS t FROM primary_failures p),
chosen AS (SELECT run_id, failure_type, {_priority('t', 'failure_type')} AS priority FROM pt),
strategy_table AS ({_STRATEGY_TABLE})
SELECT failure_type, strategy, count(*) AS runs, count(DISTINCT f.repo_id) AS repos
FROM chosen JOIN strategy_table USING (priority) JOIN failed f USING (run_id)
GROUP BY failure_type, strategy"""

JOB_LOG_LINES = """WITH latest_logs AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, job_name ORDER BY fetched_at DESC) AS rn_
    FROM run_logs) WHERE rn_ = 1),
b AS (
  SELECT run_id, job_name, fetched_at,
         string_split(regexp_replace(replace(log_text, chr(13) || chr(10), chr(10)), '\\n$', ''), chr(10)) AS pieces
  FROM latest_logs WHERE log_text <> '')
SELECT run_id, job_name, fetched_at, CAST(line_no AS INTEGER) AS line_no, text
FROM (SELECT run_id, job_name, fetched_at, UNNEST(pieces) AS text, UNNEST(range(1, len(pieces) + 1)) AS line_no FROM b)"""

TOP_ERROR_SIGNATURES = f"""WITH {FAILURES},
sig AS (
  SELECT trim(regexp_replace(regexp_replace(lower(error_text), '\\d+', '#', 'g'), '\\s+', ' ', 'g')) AS signature
  FROM failed_steps WHERE error_text IS NOT NULL AND error_text <> '')
SELECT signature, failures_est, CAST(rank AS INTEGER) AS rank FROM (
  SELECT signature, CAST(count(*) AS DOUBLE) AS failures_est,
         row_number() OVER (ORDER BY count(*) DESC, signature) AS rank
  FROM sig GROUP BY signature) WHERE rank <= 20"""

_FLAKY_FT, _ = _classify("step_name", "error_message")

FLAKY_STEPS = f"""WITH {RUN_STATE},
{LATEST_STEPS},
st AS (
  SELECT s.run_id, s.job_no, s.step_no, s.job_name, s.step.name AS step_name, s.step.conclusion AS c,
         CASE WHEN s.step.error_text IS NOT NULL AND s.step.error_text <> '' THEN s.step.error_text
              ELSE 'Step ''' || s.step.name || ''' failed with conclusion: failure' END AS error_message,
         r.repo_id, r.head_sha, r.created_at
  FROM steps s JOIN runs r USING (run_id))
SELECT f.run_id, f.job_no, f.step_no, f.head_sha, f.job_name, f.step_name,
       CASE WHEN ({_FLAKY_FT}) = 'test_failure' THEN 'flaky_test' ELSE 'transient' END AS label
FROM st f
WHERE f.c = 'failure' AND EXISTS (
  SELECT 1 FROM st s WHERE s.c = 'success' AND s.repo_id = f.repo_id AND s.head_sha = f.head_sha
   AND s.job_name = f.job_name AND s.step_name = f.step_name
   AND (s.created_at > f.created_at OR (s.created_at = f.created_at AND s.run_id > f.run_id)))"""

WORKFLOW_RECORD_CONTRACT = """SELECT workflow_id, repo_id, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT workflow_id, repo_id, list_sort(list_filter([
    CASE WHEN workflow_id IS NULL THEN 'workflow_id_missing' END,
    CASE WHEN repo_id IS NULL THEN 'repo_id_missing' END,
    CASE WHEN filename IS NULL THEN 'filename_missing' END,
    CASE WHEN path IS NULL THEN 'path_missing' END,
    CASE WHEN content IS NULL THEN 'content_missing' END,
    CASE WHEN confidence IS NOT NULL AND NOT (confidence BETWEEN 0 AND 1) THEN 'confidence_range' END,
    CASE WHEN NOT coalesce(starts_with(path, '.github/workflows/'), false) THEN 'path_outside_workflows' END,
    CASE WHEN confidence IS NOT NULL AND generated_at IS NULL THEN 'generated_without_time' END],
    lambda x: x IS NOT NULL)) AS reasons
  FROM workflows)"""

WORKFLOW_DIRECTORY_FILES = """SELECT DISTINCT repo_id, ref, path, content, size_bytes FROM repo_files
WHERE kind = 'file' AND starts_with(path, '.github/workflows/')"""
