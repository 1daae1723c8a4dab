"""Reference SQL (DuckDB) for the profiling and raw-text audit jobs in
:mod:`runwright.plans.fleet`."""

REPO_TREE = """tree AS (
  SELECT DISTINCT r.repo_id, f.path, f.content
  FROM repos r JOIN repo_files f
    ON f.repo_id = r.repo_id AND f.ref = coalesce(r.default_branch, 'main') AND f.kind = 'file')"""

MARKERS = f"""{REPO_TREE},
m AS (
  SELECT r.repo_id,
    count(DISTINCT t.path) AS files,
    coalesce(bool_or(t.path = 'requirements.txt'), false) AS has_requirements_txt,
    coalesce(bool_or(t.path = 'setup.py'), false) AS has_setup_py,
    coalesce(bool_or(t.path = 'pyproject.toml'), false) AS has_pyproject_toml,
    coalesce(bool_or(t.path = 'Pipfile'), false) AS has_pipfile,
    coalesce(bool_or(t.path = 'poetry.lock'), false) AS has_poetry_lock,
    coalesce(bool_or(t.path = 'package.json'), false) AS has_package_json,
    coalesce(bool_or(t.path = 'yarn.lock'), false) AS has_yarn_lock,
    coalesce(bool_or(t.path = 'pnpm-lock.yaml'), false) AS has_pnpm_lock,
    coalesce(bool_or(t.path = 'pom.xml'), false) AS has_pom_xml,
    coalesce(bool_or(t.path = 'build.gradle'), false) AS has_build_gradle,
    coalesce(bool_or(t.path = 'build.gradle.kts'), false) AS has_build_gradle_kts,
    coalesce(bool_or(t.path = 'go.mod'), false) AS has_go_mod,
    coalesce(bool_or(t.path = 'Cargo.toml'), false) AS has_cargo_toml,
    coalesce(bool_or(t.path = 'Gemfile'), false) AS has_gemfile,
    coalesce(bool_or(t.path IN ('.ruff.toml', 'ruff.toml', '.flake8', 'pylintrc', '.pylintrc')), false) AS has_linter_config,
    coalesce(bool_or(ends_with(t.path, '.py')), false) AS any_py,
    coalesce(bool_or(ends_with(t.path, '.java')), false) AS any_java,
    coalesce(bool_or(contains(t.path, 'build.gradle')), false) AS any_gradle,
    coalesce(bool_or(contains(t.path, 'tests/') OR contains(t.path, 'test/') OR contains(t.path, 'test_') OR contains(t.path, '_test.py')), false) AS any_py_test,
    coalesce(bool_or(ends_with(t.path, '.java') AND contains(lower(t.path), 'test')), false) AS any_java_test,
    coalesce(bool_or(contains(t.path, '_test.go')), false) AS any_go_test
  FROM repos r LEFT JOIN tree t USING (repo_id) GROUP BY r.repo_id),
lang AS (
  SELECT *, CASE
    WHEN has_requirements_txt OR has_setup_py OR has_pyproject_toml OR has_pipfile OR has_poetry_lock OR any_py THEN 'python'
    WHEN has_package_json THEN 'node'
    WHEN has_pom_xml OR has_build_gradle OR has_build_gradle_kts OR any_java THEN 'java'
    WHEN has_go_mod THEN 'go' WHEN has_cargo_toml THEN 'rust' WHEN has_gemfile THEN 'ruby'
    ELSE 'generic' END AS language
  FROM m)"""

ROOT_MARKER_FLAGS = f"""WITH {MARKERS}
SELECT * FROM m"""

PRIMARY_LANGUAGE = f"""WITH {MARKERS}
SELECT repo_id, language FROM lang"""

PACKAGE_MANAGER = f"""WITH {MARKERS}
SELECT repo_id, language, CASE
  WHEN language = 'python' THEN CASE WHEN has_poetry_lock OR has_pyproject_toml THEN 'poetry'
                                     WHEN has_pipfile THEN 'pipenv' ELSE 'pip' END
  WHEN language = 'node' THEN CASE WHEN has_pnpm_lock THEN 'pnpm' WHEN has_yarn_lock THEN 'yarn' ELSE 'npm' END
  WHEN language = 'go' THEN 'go' WHEN language = 'rust' THEN 'cargo' WHEN language = 'ruby' THEN 'bundler'
  END AS package_manager
FROM lang"""

DEPENDENCY_FILE = f"""WITH {MARKERS}
SELECT repo_id, language, CASE
  WHEN language = 'python' THEN CASE WHEN has_requirements_txt THEN 'requirements.txt'
       WHEN has_pyproject_toml THEN 'pyproject.toml' WHEN has_pipfile THEN 'Pipfile' END
  WHEN language = 'node' THEN 'package.json'
  WHEN language = 'java' THEN CASE WHEN has_pom_xml THEN 'pom.xml' WHEN any_gradle THEN 'build.gradle' END
  WHEN language = 'go' THEN 'go.mod' WHEN language = 'rust' THEN 'Cargo.toml' WHEN language = 'ruby' THEN 'Gemfile'
  END AS dependencies_file
FROM lang"""

BUILD_TOOL = f"""WITH {MARKERS}
SELECT repo_id, language, CASE
  WHEN language = 'python' THEN CASE WHEN has_poetry_lock OR has_pyproject_toml THEN 'poetry'
                                     WHEN has_pipfile THEN 'pipenv' ELSE 'pip' END
  WHEN language = 'node' THEN 'npm'
  WHEN language = 'java' THEN CASE WHEN has_pom_xml THEN 'maven' WHEN any_gradle THEN 'gradle' END
  END AS build_tool
FROM lang"""

PYTHON_VERSION = f"""WITH {MARKERS},
pv AS (
  SELECT repo_id,
    max(CASE WHEN path = 'pyproject.toml' AND content <> ''
        THEN nullif(regexp_extract(regexp_extract(content, 'python\\s*=\\s*["'']([^"'']+)["'']', 1), '\\d+\\.\\d+', 0), '') END) AS from_pyproject,
    max(CASE WHEN path = '.python-version' AND content <> ''
        THEN regexp_replace(content, '^\\s+|\\s+$', '', 'g') END) AS from_file
  FROM tree GROUP BY repo_id)
SELECT l.repo_id, coalesce(pv.from_pyproject, pv.from_file, '3.11') AS language_version
FROM lang l LEFT JOIN pv USING (repo_id) WHERE l.language = 'python'"""

TEST_FRAMEWORK = f"""WITH {MARKERS},
fw AS (
  SELECT repo_id,
    bool_or(path = 'pyproject.toml' AND content <> '' AND contains(content, 'pytest')) AS pyproject_pytest,
    arg_min(CASE WHEN contains(content, 'pytest') THEN 'pytest' WHEN contains(content, 'unittest') THEN 'unittest' END,
            CASE path WHEN 'requirements.txt' THEN 1 WHEN 'requirements-dev.txt' THEN 2 WHEN 'dev-requirements.txt' THEN 3 END)
      FILTER (WHERE path IN ('requirements.txt', 'requirements-dev.txt', 'dev-requirements.txt') AND content <> ''
              AND (contains(content, 'pytest') OR contains(content, 'unittest'))) AS req_fw
  FROM tree GROUP BY repo_id)
SELECT l.repo_id, CASE WHEN coalesce(fw.pyproject_pytest, false) THEN 'pytest' ELSE coalesce(fw.req_fw, 'pytest') END AS test_framework
FROM lang l LEFT JOIN fw USING (repo_id) WHERE l.language = 'python'"""

MANIFEST_LOOKUP = """WITH wanted AS (
  SELECT r.repo_id, coalesce(r.default_branch, 'main') AS ref, p.path
  FROM repos r CROSS JOIN (VALUES ('requirements.txt'), ('pyproject.toml'), ('Pipfile'), ('.python-version'),
       ('package.json'), ('requirements-dev.txt'), ('dev-requirements.txt')) p(path)),
files AS (SELECT DISTINCT repo_id, ref, path, content FROM repo_files WHERE kind = 'file')
SELECT w.repo_id, w.path, f.content, f.path IS NOT NULL AS found
FROM wanted w LEFT JOIN files f USING (repo_id, ref, path)"""

OVERSIZED_WORKFLOWS = """SELECT workflow_id, CAST(length(content) AS INTEGER) AS length, 'error' AS severity
FROM workflows WHERE length(content) > 10240"""

WORKFLOW_CHANGE_STATS = """SELECT workflow_id, [path] AS files_changed,
       CAST(length(content) - length(replace(content, chr(10), '')) AS INTEGER) AS lines_added, 0 AS lines_removed
FROM workflows"""

DENIED_COMMANDS = """SELECT workflow_id, command, 'security' AS severity
FROM workflows CROSS JOIN (VALUES ('curl | bash'), ('wget | sh'), ('rm -rf /')) c(command)
WHERE contains(content, command)"""

DENIED_ACTIONS = """SELECT workflow_id, entry, 'security' AS severity
FROM workflows CROSS JOIN (VALUES ('actions/github-script@*'), ('crazy-max/ghaction-github-runtime@*')) a(entry)
WHERE regexp_matches(content, 'uses:.*' || replace(entry, '*', '.*'))"""

DANGEROUS_SHELL = """SELECT workflow_id, pattern_no, rule_id, 'security' AS severity
FROM workflows CROSS JOIN (VALUES (1, 'eval', 'eval\\s+\\$'), (2, 'curl_subshell', '\\$\\([^)]*curl[^)]*\\)'),
                                  (3, 'wget_pipe', 'wget.*\\|.*sh')) p(pattern_no, rule_id, rx)
WHERE regexp_matches(content, rx)"""

PLANNED_MATRIX = f"""WITH {MARKERS},
fam AS (SELECT repo_id, language AS family FROM lang WHERE language IN ('python', 'node', 'java')),
v AS (SELECT * FROM (VALUES ('python', 1, '3.9'), ('python', 2, '3.10'), ('python', 3, '3.11'), ('python', 4, '3.12'),
      ('node', 1, '18'), ('node', 2, '20'), ('node', 3, '21'), ('java', 1, '11'), ('java', 2, '17'), ('java', 3, '21'))
      t(family, ordinal, version))
SELECT repo_id, ordinal, version FROM fam JOIN v USING (family)"""

NODE_SCRIPTS = """scripts AS (
  SELECT repo_id,
    bool_or(json_valid(content) AND try(json_type(content)) = 'OBJECT'
            AND try(json_type(content, '$.scripts')) = 'OBJECT'
            AND try(json_exists(content, '$.scripts.test'))) AS test_script,
    bool_or(json_valid(content) AND try(json_type(content)) = 'OBJECT'
            AND try(json_type(content, '$.scripts')) = 'OBJECT'
            AND try(json_exists(content, '$.scripts.lint'))) AS lint_script,
    bool_or(path = 'pyproject.toml' AND (contains(content, 'ruff') OR contains(content, 'flake8')
            OR contains(content, 'pylint') OR contains(content, 'black'))) AS pyproject_linter
  FROM tree WHERE path IN ('package.json', 'pyproject.toml') GROUP BY repo_id)"""

TESTS_PRESENT = f"""WITH {MARKERS},
{NODE_SCRIPTS}
SELECT l.repo_id, l.language, CASE
  WHEN language = 'python' THEN any_py_test
  WHEN language = 'node' THEN coalesce(s.test_script, false)
  WHEN language = 'java' THEN any_java_test
  WHEN language = 'go' THEN any_go_test
  WHEN language = 'rust' THEN true ELSE false END AS has_tests
FROM lang l LEFT JOIN scripts s USING (repo_id)"""

LINTER_CONFIGURED = f"""WITH {MARKERS},
{NODE_SCRIPTS}
SELECT l.repo_id, l.language, CASE
  WHEN language = 'python' THEN has_linter_config OR coalesce(s.pyproject_linter, false)
  WHEN language = 'node' THEN coalesce(s.lint_script, false) ELSE false END AS has_linter
FROM lang l LEFT JOIN scripts s USING (repo_id)"""

TEMPLATE_ASSIGNMENT = f"""WITH {MARKERS},
t AS (
  SELECT repo_id, language, CASE
    WHEN language = 'python' THEN 'python-' || CASE WHEN has_poetry_lock OR has_pyproject_toml THEN 'poetry'
                                                    WHEN has_pipfile THEN 'pipenv' ELSE 'pip' END
    WHEN language = 'node' THEN 'node-' || CASE WHEN has_pnpm_lock THEN 'pnpm' WHEN has_yarn_lock THEN 'yarn' ELSE 'npm' END
    WHEN language = 'java' THEN CASE WHEN NOT has_pom_xml AND any_gradle THEN 'java-gradle' ELSE 'java-maven' END
    ELSE 'generic' END AS template
  FROM lang)
SELECT repo_id, language, template, split_part(template, '-', 1) AS family FROM t"""
