"""Reference SQL (DuckDB) for the agent-record jobs in :mod:`runwright.plans.agent`."""

from runwright.plans.runs_sql import RUN_STATE

ATTEMPTS = """attempts AS (
  SELECT * FROM (
    SELECT DISTINCT repo_id, commit_sha, pipeline_id, branch_name, committed_at, commit_message,
      CAST(nullif(regexp_extract(commit_message, '(?m)^Healing attempt #0*([1-9][0-9]*)\\r?$', 1), '') AS INTEGER) AS attempt_number
    FROM commits) WHERE attempt_number IS NOT NULL AND pipeline_id IS NOT NULL)"""

OUTCOMES = f"""{RUN_STATE},
{ATTEMPTS},
cand AS (
  SELECT a.repo_id, a.commit_sha, r.run_id, r.conclusion,
         row_number() OVER (PARTITION BY a.repo_id, a.commit_sha ORDER BY r.created_at, r.run_id) AS rn
  FROM attempts a JOIN runs r ON r.repo_id = a.repo_id AND r.head_branch = a.branch_name
   AND r.created_at >= a.committed_at),
outcomes AS (
  SELECT a.*, c.run_id,
         CASE WHEN c.conclusion = 'success' THEN true WHEN c.conclusion = 'failure' THEN false END AS resulted_in_success,
         regexp_replace(split_part(a.commit_message, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS fix
  FROM attempts a LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c USING (repo_id, commit_sha))"""

ATTEMPT_LEDGER = f"""WITH {ATTEMPTS},
firsts AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY pipeline_id, attempt_number ORDER BY committed_at, commit_sha) AS rn_
    FROM attempts) WHERE rn_ = 1)
SELECT pipeline_id, attempt_number, commit_sha, repo_id, branch_name, committed_at,
       CAST(count(*) OVER (PARTITION BY pipeline_id) AS INTEGER) AS attempts,
       attempt_number = max(attempt_number) OVER (PARTITION BY pipeline_id) AS is_latest,
       max(attempt_number) OVER (PARTITION BY pipeline_id) >= 3 AS budget_spent
FROM firsts"""

DAILY_QUOTA = f"""WITH {ATTEMPTS}
SELECT repo_id, commit_sha, day, CAST(rank AS INTEGER) AS rank, rank <= 2 AS admitted FROM (
  SELECT repo_id, commit_sha, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY repo_id, CAST(committed_at AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY committed_at, commit_sha) AS rank
  FROM attempts)"""

ATTEMPT_NEXT_RUN = f"""WITH {OUTCOMES}
SELECT repo_id, commit_sha, pipeline_id, attempt_number, run_id, resulted_in_success FROM outcomes"""

FIX_EFFECTIVENESS = f"""WITH {OUTCOMES}
SELECT fix, count(*) AS attempts, count(resulted_in_success) AS labelled,
       count(*) FILTER (WHERE resulted_in_success) AS successes,
       CASE WHEN count(resulted_in_success) > 0
            THEN count(*) FILTER (WHERE resulted_in_success) / count(resulted_in_success) END AS success_rate,
       avg(attempt_number) AS mean_attempt_number
FROM outcomes GROUP BY fix"""

PRIOR_FIX_SUCCESS = f"""WITH {OUTCOMES},
lab AS (SELECT *, CAST(resulted_in_success AS INTEGER) AS ok FROM outcomes WHERE resulted_in_success IS NOT NULL)
SELECT repo_id, commit_sha, fix,
       CAST(count(*) OVER w AS INTEGER) AS prior_attempts,
       CASE WHEN count(*) OVER w > 0 THEN sum(ok) OVER w / count(*) OVER w END AS prior_rate
FROM lab WINDOW w AS (PARTITION BY fix ORDER BY committed_at, commit_sha ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PULL_REQUEST_FATE = f"""WITH {RUN_STATE},
c AS (SELECT DISTINCT * FROM commits),
prs AS (
  SELECT repo_id, pr_number, branch_name, lower(regexp_replace(pr_status, '^\\s+|\\s+$', '', 'g')) AS status FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, pr_number ORDER BY committed_at, commit_sha) AS rn
    FROM c WHERE pr_number IS NOT NULL) WHERE rn = 1),
att AS (
  SELECT repo_id, branch_name, count(*) AS attempts FROM c
  WHERE regexp_matches(commit_message, '(?m)^Healing attempt #0*[1-9][0-9]*\\r?$') GROUP BY 1, 2),
last AS (
  SELECT repo_id, head_branch AS branch_name, conclusion AS last_conclusion FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, head_branch ORDER BY created_at DESC, run_id DESC) AS rn
    FROM runs WHERE head_branch IS NOT NULL) WHERE rn = 1)
SELECT p.repo_id, p.pr_number, p.branch_name, p.status, CAST(coalesce(a.attempts, 0) AS INTEGER) AS attempts,
       l.last_conclusion
FROM prs p LEFT JOIN att a USING (repo_id, branch_name) LEFT JOIN last l USING (repo_id, branch_name)"""

JAVA_PIN_PATCH = """SELECT workflow_id, patched AS content, patched <> content AS changed FROM (
  SELECT workflow_id, content,
         replace(replace(content, 'java-version: ''11''', 'java-version: ''17'''),
                 'java-version: ''21''', 'java-version: ''17''') AS patched
  FROM workflows)"""

STAGES = """a AS (SELECT DISTINCT * FROM agent_audit),
flagged AS (
  SELECT *, lag(seq) OVER w AS p_seq, lag(agent) OVER w AS p_agent, lag(action) OVER w AS p_action
  FROM a WINDOW w AS (PARTITION BY pipeline_id ORDER BY seq)),
stages AS (
  SELECT * EXCLUDE (p_seq, p_agent, p_action) FROM flagged
  WHERE NOT coalesce(p_seq = seq - 1 AND p_action = action AND p_agent = agent || 'Agent', false))"""

STAGE_HISTORY = f"""WITH {STAGES}
SELECT pipeline_id, CAST(row_number() OVER (PARTITION BY pipeline_id ORDER BY seq) AS INTEGER) AS ordinal,
       agent, action, substring(result, 1, 500) AS result, duration_seconds, recorded_at,
       coalesce(agent = 'error', false) AS is_error
FROM stages"""

LAST_STAGE_FUNNEL = f"""WITH {STAGES},
per AS (
  SELECT pipeline_id, arg_max(agent, seq) FILTER (WHERE agent <> 'error') AS last_agent,
         bool_or(agent = 'error') AS has_error
  FROM stages GROUP BY pipeline_id),
p AS (SELECT DISTINCT pipeline_id FROM pipelines)
SELECT coalesce(regexp_replace(per.last_agent, 'Agent$', ''), 'none') AS last_stage,
       CASE WHEN coalesce(per.has_error, false) THEN 'error' ELSE 'finished' END AS outcome,
       count(*) AS requests
FROM p LEFT JOIN per USING (pipeline_id) GROUP BY 1, 2"""

STAGE_DURATIONS = f"""WITH {STAGES}
SELECT agent, count(*) AS stages, CAST(sum(CAST(duration_seconds AS DECIMAL(38,18))) AS DOUBLE) AS total_seconds,
       quantile_cont(duration_seconds, 0.5) AS p50, quantile_cont(duration_seconds, 0.95) AS p95,
       max(duration_seconds) AS max_seconds
FROM stages WHERE agent <> 'error' AND duration_seconds IS NOT NULL GROUP BY agent"""

MODEL_CALLS = """SELECT model, count(*) AS calls, count(*) FILTER (WHERE done) AS done_calls,
       CAST(coalesce(sum(prompt_eval_count), 0) AS BIGINT) AS prompt_tokens,
       CAST(coalesce(sum(eval_count), 0) AS BIGINT) AS output_tokens,
       avg(total_duration / 1e9) AS avg_seconds
FROM model_responses GROUP BY model"""

REQUESTS = """p AS (
  SELECT DISTINCT pipeline_id, branch, mode, dry_run, started_at,
         regexp_replace(repo_spec, '^\\s+|\\s+$', '', 'g') AS spec FROM pipelines),
parts AS (
  SELECT *, CASE WHEN strpos(spec, '/') > 0 THEN lower(substring(spec, 1, strpos(spec, '/') - 1)) END AS o,
            CASE WHEN strpos(spec, '/') > 0 THEN lower(substring(spec, strpos(spec, '/') + 1)) END AS n
  FROM p),
keyed AS (
  SELECT lower(owner) AS o, lower(name) AS n, min(repo_id) AS repo_id, arg_min(default_branch, repo_id) AS default_branch
  FROM repos GROUP BY 1, 2 HAVING count(*) = 1),
requests AS (
  SELECT pipeline_id, mode, dry_run, started_at,
         CASE WHEN st = 'resolved' THEN repo_id END AS repo_id,
         CASE WHEN st = 'resolved' THEN coalesce(branch, default_branch, 'main') END AS branch,
         st AS status
  FROM (SELECT parts.*, k.repo_id, k.default_branch,
               CASE WHEN o IS NULL OR o = '' OR n = '' THEN 'malformed'
                    WHEN k.repo_id IS NOT NULL THEN 'resolved' ELSE 'unknown' END AS st
        FROM parts LEFT JOIN keyed k USING (o, n)))"""

RESOLVED_REQUESTS = f"""WITH {REQUESTS}
SELECT pipeline_id, repo_id, branch, status FROM requests"""

WORK_BRANCHES = f"""WITH {REQUESTS},
g AS (
  SELECT *, 'agent/ci-' || strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S') AS branch_name
  FROM requests WHERE status = 'resolved' AND mode IN ('generate-only', 'full') AND NOT dry_run),
per AS (
  SELECT repo_id, branch_name, count(*) OVER (PARTITION BY repo_id, branch_name) AS requests, branch,
         row_number() OVER (PARTITION BY repo_id, branch_name ORDER BY started_at, pipeline_id) AS rn
  FROM g)
SELECT repo_id, branch_name, branch AS source_branch, requests,
       EXISTS (SELECT 1 FROM repo_files f WHERE f.repo_id = per.repo_id AND f.ref = per.branch_name) AS existed
FROM per WHERE rn = 1"""

SNAPSHOT_WITH_COMMITTED_WORKFLOWS = """WITH base AS (
  SELECT DISTINCT repo_id, ref, path, content, size_bytes FROM repo_files WHERE kind = 'file'),
ch AS (
  SELECT repo_id, ref, path, content FROM (
    SELECT c.repo_id, c.branch_name AS ref, w.path, w.content,
           row_number() OVER (PARTITION BY c.repo_id, c.branch_name, w.path
                              ORDER BY c.committed_at DESC, c.commit_sha DESC) AS rn
    FROM commits c JOIN workflows w ON w.workflow_id = c.workflow_id) WHERE rn = 1)
SELECT coalesce(ch.repo_id, base.repo_id) AS repo_id, coalesce(ch.ref, base.ref) AS ref,
       coalesce(ch.path, base.path) AS path,
       CASE WHEN ch.repo_id IS NOT NULL THEN ch.content ELSE base.content END AS content,
       CASE WHEN ch.repo_id IS NOT NULL THEN CAST(octet_length(encode(ch.content)) AS BIGINT) ELSE base.size_bytes END AS size_bytes,
       ch.repo_id IS NOT NULL AS changed
FROM base FULL OUTER JOIN ch ON base.repo_id = ch.repo_id AND base.ref = ch.ref AND base.path = ch.path"""
