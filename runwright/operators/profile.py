"""Repository profiling: file-tree markers, language and tooling detection.

The file table is reduced to one row of flags per (repo_id, ref) *before* it
meets the repository table.  The reduction is a partial aggregate, so a
monorepo holding a large share of all files is folded map-side and never
lands whole in one task; manifest content is turned into a few small derived
values per row (version string, framework, script map) before the shuffle.
Only root manifests are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Root file names whose presence is a marker (exact, case-sensitive).
ROOT_MARKERS = {
    "has_requirements_txt": "requirements.txt",
    "has_setup_py": "setup.py",
    "has_pyproject_toml": "pyproject.toml",
    "has_pipfile": "Pipfile",
    "has_poetry_lock": "poetry.lock",
    "has_package_json": "package.json",
    "has_yarn_lock": "yarn.lock",
    "has_pnpm_lock": "pnpm-lock.yaml",
    "has_pom_xml": "pom.xml",
    "has_build_gradle": "build.gradle",
    "has_build_gradle_kts": "build.gradle.kts",
    "has_go_mod": "go.mod",
    "has_cargo_toml": "Cargo.toml",
    "has_gemfile": "Gemfile",
}
# Python linter configuration files at the root.
LINTER_CONFIGS = [".ruff.toml", "ruff.toml", ".flake8", "pylintrc", ".pylintrc"]
# Linter names looked for in pyproject.toml (case-sensitive substrings).
PYPROJECT_LINTERS = ["ruff", "flake8", "pylint", "black"]
# Requirement files searched for a test framework, in order.
REQUIREMENT_FILES = ["requirements.txt", "requirements-dev.txt", "dev-requirements.txt"]
# Python version declared in pyproject.toml; also matches requires-python.
PYPROJECT_PYTHON = r"""python\s*=\s*["']([^"']+)["']"""
DEFAULT_PYTHON = "3.11"

MARKER_COLUMNS = [*ROOT_MARKERS, "has_linter_config", "any_py", "any_java", "any_gradle",
                  "any_py_test", "any_java_test", "any_go_test"]


def file_tree(repo_files: DataFrame) -> DataFrame:
    """File rows only; repeated rows are harmless to every flag computed from them."""
    return repo_files.where(F.col("kind") == "file").select("repo_id", "ref", "path", "content")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def package_scripts(content: Column) -> Column:
    """The ``scripts`` object of a package.json as map<string, variant>.

    NULL when the text is not a JSON object as it is (truncated, byte-order
    mark, array), or scripts is NULL or not an object.  A repeated key keeps
    its last value.
    """
    return F.try_variant_get(F.try_parse_json(content), "$.scripts", "map<string,variant>")


def string_scripts(scripts: Column) -> Column:
    """Only the entries whose value is a JSON string, as map<string,string>."""
    strings = F.map_filter(scripts, lambda _k, v: F.schema_of_variant(v) == "STRING")
    return F.transform_values(strings, lambda _k, v: F.variant_get(v, "$", "string"))


def tree_markers(repo_files: DataFrame, count_files: bool = False) -> DataFrame:
    """One row of detection inputs per (repo_id, ref).

    Every flag is duplicate-insensitive (``bool_or``, ``max``), so the whole
    reduction aggregates map-side and shuffles one row per (repo_id, ref) per
    task.  The exact number of distinct paths (``count_files``) needs a
    shuffle at file granularity and is computed only when asked for.
    """
    p, content = F.col("path"), F.col("content")
    py_version_capture = F.regexp_extract(content, "(?U)" + PYPROJECT_PYTHON, 1)
    pyproject = (p == "pyproject.toml") & _nonempty(content)
    rows = file_tree(repo_files).select(
        "repo_id", "ref", "path",
        *[(p == name).alias(flag) for flag, name in ROOT_MARKERS.items()],
        p.isin(*LINTER_CONFIGS).alias("has_linter_config"),
        p.endswith(".py").alias("any_py"),
        p.endswith(".java").alias("any_java"),
        p.contains("build.gradle").alias("any_gradle"),
        (p.contains("tests/") | p.contains("test/") | p.contains("test_")
         | p.contains("_test.py")).alias("any_py_test"),
        (p.endswith(".java") & F.lower(p).contains("test")).alias("any_java_test"),
        p.contains("_test.go").alias("any_go_test"),
        F.when(pyproject, F.nullif(F.regexp_extract(py_version_capture, r"(?U)\d+\.\d+", 0),
                                   F.lit(""))).alias("pyproject_version"),
        F.when(pyproject, content.contains("pytest")).alias("pyproject_pytest"),
        F.when(pyproject, F.greatest(*[content.contains(x) for x in PYPROJECT_LINTERS]))
        .alias("pyproject_linter"),
        F.when((p == ".python-version") & _nonempty(content),
               F.regexp_replace(content, r"(?U)^\s+|\s+$", "")).alias("python_version_file"),
        F.when(p.isin(*REQUIREMENT_FILES) & _nonempty(content),
               F.when(content.contains("pytest"), "pytest")
               .when(content.contains("unittest"), "unittest")).alias("req_framework"),
        F.when(p.isin(*REQUIREMENT_FILES) & _nonempty(content),
               F.array_position(F.array(*[F.lit(x) for x in REQUIREMENT_FILES]), p))
        .alias("req_rank"),
        F.when((p == "package.json"), package_scripts(content)).alias("scripts"))
    flags = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in MARKER_COLUMNS]
    extra = [F.count_distinct("path").alias("files")] if count_files else []
    return rows.groupBy("repo_id", "ref").agg(
        *extra,
        *flags,
        F.max("pyproject_version").alias("pyproject_version"),
        F.coalesce(F.bool_or("pyproject_pytest"), F.lit(False)).alias("pyproject_pytest"),
        F.coalesce(F.bool_or("pyproject_linter"), F.lit(False)).alias("pyproject_linter"),
        F.max("python_version_file").alias("python_version_file"),
        F.min_by("req_framework", F.when(F.col("req_framework").isNotNull(), F.col("req_rank")))
        .alias("req_framework"),
        F.any_value("scripts", True).alias("scripts"))


def default_refs(repos: DataFrame) -> DataFrame:
    """Each repository at its default branch, 'main' when that is NULL."""
    return repos.select("repo_id", "owner", "name",
                        F.coalesce("default_branch", F.lit("main")).alias("ref"))


def markers_at(wanted: DataFrame, repo_files: DataFrame, count_files: bool = False) -> DataFrame:
    """Markers for each wanted (repo_id, ref); an absent tree gives false flags (and 0 files)."""
    m = tree_markers(repo_files, count_files)
    joined = wanted.join(m, ["repo_id", "ref"], "left")
    fill = {c: False for c in MARKER_COLUMNS + ["pyproject_pytest", "pyproject_linter"]}
    if count_files:
        fill["files"] = 0
    return joined.fillna(fill)


def detect(markers: DataFrame) -> DataFrame:
    """Language, tooling, version, framework, tests, linter and custom commands."""
    m = F.col
    python = (m("has_requirements_txt") | m("has_setup_py") | m("has_pyproject_toml")
              | m("has_pipfile") | m("has_poetry_lock") | m("any_py"))
    java = m("has_pom_xml") | m("has_build_gradle") | m("has_build_gradle_kts") | m("any_java")
    language = (F.when(python, "python").when(m("has_package_json"), "node").when(java, "java")
                .when(m("has_go_mod"), "go").when(m("has_cargo_toml"), "rust")
                .when(m("has_gemfile"), "ruby").otherwise("generic"))
    lang = m("language")
    py_pm = (F.when(m("has_poetry_lock") | m("has_pyproject_toml"), "poetry")
             .when(m("has_pipfile"), "pipenv").otherwise("pip"))
    node_pm = F.when(m("has_pnpm_lock"), "pnpm").when(m("has_yarn_lock"), "yarn").otherwise("npm")
    package_manager = (F.when(lang == "python", py_pm).when(lang == "node", node_pm)
                       .when(lang == "go", "go").when(lang == "rust", "cargo")
                       .when(lang == "ruby", "bundler"))
    java_dep = F.when(m("has_pom_xml"), "pom.xml").when(m("any_gradle"), "build.gradle")
    py_dep = (F.when(m("has_requirements_txt"), "requirements.txt")
              .when(m("has_pyproject_toml"), "pyproject.toml").when(m("has_pipfile"), "Pipfile"))
    dependencies_file = (F.when(lang == "python", py_dep).when(lang == "node", "package.json")
                         .when(lang == "java", java_dep).when(lang == "go", "go.mod")
                         .when(lang == "rust", "Cargo.toml").when(lang == "ruby", "Gemfile"))
    java_build = F.when(m("has_pom_xml"), "maven").when(m("any_gradle"), "gradle")
    build_tool = (F.when(lang == "python", py_pm).when(lang == "node", "npm")
                  .when(lang == "java", java_build))
    scripts = m("scripts")

    def has_script(key: str) -> Column:
        return F.coalesce(F.map_contains_key(scripts, key), F.lit(False))

    has_tests = (F.when(lang == "python", m("any_py_test"))
                 .when(lang == "node", has_script("test"))
                 .when(lang == "java", m("any_java_test"))
                 .when(lang == "go", m("any_go_test"))
                 .when(lang == "rust", True).otherwise(False))
    has_linter = (F.when(lang == "python", m("has_linter_config") | m("pyproject_linter"))
                  .when(lang == "node", has_script("lint")).otherwise(False))
    version = F.when(lang == "python", F.coalesce(m("pyproject_version"), m("python_version_file"),
                                                  F.lit(DEFAULT_PYTHON)))
    framework = F.when(lang == "python", F.when(m("pyproject_pytest"), "pytest")
                       .otherwise(F.coalesce(m("req_framework"), F.lit("pytest"))))
    custom = F.when(lang == "node", F.coalesce(string_scripts(scripts),
                                              F.create_map().cast("map<string,string>")))
    return (markers.withColumn("language", language)
            .withColumn("package_manager", package_manager)
            .withColumn("dependencies_file", dependencies_file)
            .withColumn("build_tool", build_tool)
            .withColumn("has_tests", has_tests)
            .withColumn("has_linter", has_linter)
            .withColumn("language_version", version)
            .withColumn("test_framework", framework)
            .withColumn("custom_commands", custom))


def profile_repos(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Full profile of every repository at its default branch."""
    return detect(markers_at(default_refs(repos), repo_files))


def extract_scripts(repos: DataFrame, repo_files: DataFrame) -> DataFrame:
    """String-valued scripts of each repository's root package.json at its default branch."""
    pkg = (file_tree(repo_files).where(F.col("path") == "package.json")
           .dropDuplicates(["repo_id", "ref", "path"]))
    wanted = default_refs(repos).select("repo_id", "ref")
    rows = pkg.join(wanted, ["repo_id", "ref"], "left_semi").select(
        "repo_id", F.explode(string_scripts(package_scripts(F.col("content"))))
        .alias("script_name", "script_command"))
    return rows


MANIFEST_PATHS = ["requirements.txt", "pyproject.toml", "Pipfile", ".python-version",
                  "package.json", "requirements-dev.txt", "dev-requirements.txt"]


def lookup_file_content(repos: DataFrame, repo_files: DataFrame,
                        paths: list[str] | None = None) -> DataFrame:
    """Content of each wanted root path per repository at its default branch.

    ``found`` is true when a file row exists, even with NULL content.  The
    file side is filtered to the wanted paths (pushed into the scan) before
    the join.
    """
    paths = paths or MANIFEST_PATHS
    files = (repo_files.where((F.col("kind") == "file") & F.col("path").isin(*paths))
             .select("repo_id", "ref", "path", "content")
             .dropDuplicates(["repo_id", "ref", "path"]))
    wanted = default_refs(repos).select(
        "repo_id", "ref", F.explode(F.array(*[F.lit(p) for p in paths])).alias("path"))
    j = wanted.join(files.withColumn("found", F.lit(True)), ["repo_id", "ref", "path"], "left")
    return j.select("repo_id", "path", "content", F.coalesce("found", F.lit(False)).alias("found"))
