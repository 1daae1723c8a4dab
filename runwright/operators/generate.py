"""Workflow generation: template variants, planned steps, matrices and the
rendered workflow document per repository.

The step catalog is a fixed literal (nine variants, under ten steps each), so
it travels inside the plan as array literals: choosing, filtering and
rendering steps are higher-order array functions evaluated row by row, with
no join and no shuffle.  Fragments are rendered once at their final
indentation; only the repository name, branch and Python version are
substituted, with YAML single-quote escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_CONFIDENCE = 0.95
CUSTOM_COMMANDS_CONFIDENCE = 0.85

# Runtime versions each template family builds on, in order.
MATRIX_VERSIONS: dict[str, tuple[str, list[str]]] = {
    "python": ("python-version", ["3.9", "3.10", "3.11", "3.12"]),
    "node": ("node-version", ["18", "20", "21"]),
    "java": ("java-version", ["11", "17", "21"]),
}

TEMPLATES = ["python-pip", "python-poetry", "python-pipenv", "node-npm", "node-yarn",
             "node-pnpm", "java-maven", "java-gradle", "generic"]


def _cache(name: str, path: str, tag: str, files: str) -> tuple[str, str, str]:
    body = ("      uses: actions/cache@v4\n"
            "      with:\n"
            f"        path: {path}\n"
            f"        key: ${{{{ runner.os }}}}-{tag}-${{{{ hashFiles({files}) }}}}\n"
            f"        restore-keys: ${{{{ runner.os }}}}-{tag}-\n")
    return (name, "always", body)


def _run(name: str, command: str, cond: str = "always") -> tuple[str, str, str]:
    return (name, cond, f"      run: {command}\n")


_PY_SETUP = ("Set up Python", "always",
             "      uses: actions/setup-python@v5\n"
             "      with:\n"
             "        python-version: '{version}'\n")
_PY_CACHE = _cache("Cache pip packages", "~/.cache/pip", "pip", "'**/requirements*.txt'")
_NODE_SETUP = ("Set up Node.js", "always",
               "      uses: actions/setup-node@v4\n"
               "      with:\n"
               "        node-version: '20'\n")
_JAVA_SETUP = ("Set up JDK", "always",
               "      uses: actions/setup-java@v4\n"
               "      with:\n"
               "        java-version: '17'\n"
               "        distribution: temurin\n")

# Steps after checkout for each template variant: (step name, condition, body).
# The condition is 'always', 'lint' (only with a linter) or 'test' (only with tests).
STEP_CATALOG: dict[str, list[tuple[str, str, str]]] = {
    "python-pip": [
        _PY_SETUP,
        _run("Install dependencies",
             "pip install -r requirements.txt || pip install -e .[dev] || echo 'Nothing to install, neither requirements nor package metadata exist'"),
        _PY_CACHE,
        _run("Lint with ruff and black", "pip install ruff black && ruff check . && black --check .", "lint"),
        _run("Run tests", "pip install pytest pytest-cov && pytest --cov --cov-report=xml", "test"),
        _run("Build package", "pip install build && python -m build"),
    ],
    "python-poetry": [
        _PY_SETUP,
        _run("Install Poetry", "pip install poetry"),
        _run("Install dependencies", "poetry install"),
        _PY_CACHE,
        _run("Lint with ruff and black", "poetry run ruff check . && poetry run black --check .", "lint"),
        _run("Run tests", "poetry run pytest --cov --cov-report=xml", "test"),
        _run("Build package", "poetry build"),
    ],
    "python-pipenv": [
        _PY_SETUP,
        _run("Install Pipenv", "pip install pipenv"),
        _run("Install dependencies", "pipenv install --dev"),
        _PY_CACHE,
        _run("Lint with ruff and black", "pipenv run ruff check . && pipenv run black --check .", "lint"),
        _run("Run tests", "pipenv run pytest --cov --cov-report=xml", "test"),
        _run("Build package", "pip install build && python -m build"),
    ],
    "node-npm": [
        _NODE_SETUP,
        _run("Install dependencies", "npm ci"),
        _cache("Cache dependencies", "~/.npm", "node", "'**/package-lock.json'"),
        _run("Lint code", "npm run lint", "lint"),
        _run("Run tests", "npm test", "test"),
        _run("Build project", "npm run build"),
    ],
    "node-yarn": [
        _NODE_SETUP,
        _run("Install dependencies", "yarn install"),
        _cache("Cache dependencies", "~/.yarn/cache", "node", "'**/yarn.lock'"),
        _run("Lint code", "yarn lint", "lint"),
        _run("Run tests", "yarn test", "test"),
        _run("Build project", "yarn build"),
    ],
    "node-pnpm": [
        _NODE_SETUP,
        _run("Install pnpm", "npm install -g pnpm"),
        _run("Install dependencies", "pnpm install"),
        _cache("Cache dependencies", "~/.pnpm-store", "node", "'**/pnpm-lock.yaml'"),
        _run("Lint code", "pnpm run lint", "lint"),
        _run("Run tests", "pnpm test", "test"),
        _run("Build project", "pnpm run build"),
    ],
    "java-maven": [
        _JAVA_SETUP,
        _cache("Cache Maven packages", "~/.m2", "m2", "'**/pom.xml'"),
        _run("Lint with Checkstyle", "mvn checkstyle:check", "lint"),
        _run("Run tests", "mvn test", "test"),
        _run("Build with Maven", "mvn package"),
    ],
    "java-gradle": [
        _JAVA_SETUP,
        _cache("Cache Gradle packages", "~/.gradle/caches", "gradle",
               "'**/*.gradle*', '**/gradle-wrapper.properties'"),
        _run("Lint with Checkstyle", "./gradlew checkstyleMain", "lint"),
        _run("Run tests", "./gradlew test", "test"),
        _run("Build with Gradle", "./gradlew build"),
    ],
    "generic": [
        _run("Lint (placeholder)", "echo \"No linter is set up for this project yet\"", "lint"),
        _run("Test (placeholder)", "echo \"No test suite is set up for this project yet\"", "test"),
        _run("Build (placeholder)", "echo \"No build is set up for this project yet\""),
    ],
}
CHECKOUT = ("Checkout code", "always", "      uses: actions/checkout@v4\n")


def template_of(language: Column, package_manager: Column, build_tool: Column) -> Column:
    """Template variant from a profile; lookup ignores case."""
    lang = F.lower(language)
    return (F.when(lang == "python", F.concat(F.lit("python-"), F.lower(package_manager)))
            .when(lang.isin("node", "javascript", "typescript"),
                  F.concat(F.lit("node-"), F.lower(package_manager)))
            .when(lang == "java", F.when(F.lower(build_tool) == "gradle", "java-gradle")
                  .otherwise("java-maven"))
            .otherwise("generic"))


def assign_templates(profiles: DataFrame) -> DataFrame:
    """Template variant and family per profiled repository."""
    t = template_of(F.col("language"), F.col("package_manager"), F.col("build_tool"))
    return profiles.withColumn("template", t).withColumn(
        "family", F.substring_index(F.col("template"), "-", 1))


def _steps_literal(template: str) -> Column:
    steps = [CHECKOUT, *STEP_CATALOG[template]]
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(c).alias("cond"),
                              F.lit(b).alias("body")) for n, c, b in steps])


def planned_steps(template: Column, has_linter: Column, has_tests: Column) -> Column:
    """The ordered steps of a repository's workflow as array<struct<name, cond, body>>."""
    catalog = None
    for name in TEMPLATES:
        catalog = (F.when(template == name, _steps_literal(name)) if catalog is None
                   else catalog.when(template == name, _steps_literal(name)))
    catalog = catalog.otherwise(_steps_literal("generic"))
    return F.filter(catalog, lambda s: (s["cond"] == "always")
                    | ((s["cond"] == "lint") & has_linter)
                    | ((s["cond"] == "test") & has_tests))


def plan_steps(templated: DataFrame) -> DataFrame:
    """One row per repository and planned step, step_no from 1."""
    steps = planned_steps(F.col("template"), F.col("has_linter"), F.col("has_tests"))
    return templated.select("repo_id", F.posexplode(steps).alias("pos", "s")).select(
        "repo_id", (F.col("pos") + 1).cast("int").alias("step_no"),
        F.col("s.name").alias("step_name"))


def matrix_versions(family: Column) -> Column:
    expr = None
    for fam, (_axis, versions) in MATRIX_VERSIONS.items():
        arr = F.array(*[F.lit(v) for v in versions])
        expr = F.when(family == fam, arr) if expr is None else expr.when(family == fam, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def matrix_axis(family: Column) -> Column:
    expr = None
    for fam, (axis, _versions) in MATRIX_VERSIONS.items():
        expr = F.when(family == fam, F.lit(axis)) if expr is None else expr.when(family == fam, axis)
    return expr


def plan_matrix(templated: DataFrame) -> DataFrame:
    """One row per repository and runtime version; generic repositories have none."""
    return templated.select("repo_id", F.posexplode(matrix_versions(F.col("family")))
                            .alias("pos", "version")).select(
        "repo_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "version")


def yaml_quote(text: Column) -> Column:
    """Single-quoted YAML scalar."""
    return F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))


def render_workflow(repo_name: Column, branch: Column, template: Column, family: Column,
                    has_linter: Column, has_tests: Column, version: Column) -> Column:
    """The workflow document text of one repository."""
    steps = planned_steps(template, has_linter, has_tests)
    body = F.array_join(F.transform(steps, lambda s: F.concat(
        F.lit("    - name: "), s["name"], F.lit("\n"), s["body"])), "")
    body = F.replace(body, F.lit("'{version}'"), yaml_quote(F.coalesce(version, F.lit("3.11"))))
    versions = F.array_join(F.transform(matrix_versions(family),
                                        lambda v: F.concat(F.lit("        - '"), v, F.lit("'\n"))),
                            "")
    matrix = F.when(F.size(matrix_versions(family)) > 0, F.concat(
        F.lit("    strategy:\n      matrix:\n        "), matrix_axis(family), F.lit(":\n"),
        versions)).otherwise(F.lit(""))
    b = yaml_quote(branch)
    header = F.concat(
        F.lit("name: "), yaml_quote(F.concat(F.lit("CI - "), repo_name)), F.lit("\n"),
        F.lit("'on':\n  push:\n    branches:\n    - "), b,
        F.lit("\n  pull_request:\n    branches:\n    - "), b,
        F.lit("\njobs:\n  ci:\n    runs-on: ubuntu-latest\n    steps:\n"))
    return F.concat(header, body, matrix)


def generation_confidence(custom_commands: Column) -> Column:
    has_custom = F.coalesce(F.size(custom_commands) > 0, F.lit(False))
    return F.when(has_custom, CUSTOM_COMMANDS_CONFIDENCE).otherwise(BASE_CONFIDENCE)


def generate_workflows(templated: DataFrame, generated_at: Column | None = None) -> DataFrame:
    """One rendered workflow per profiled repository (and branch).

    ``templated`` carries the profile columns plus ``template`` and ``family``.
    """
    content = render_workflow(F.col("name"), F.col("branch"), F.col("template"), F.col("family"),
                              F.col("has_linter"), F.col("has_tests"), F.col("language_version"))
    return templated.select(
        "repo_id", "branch", "language", "template",
        F.lit("ci.yml").alias("filename"),
        F.lit(".github/workflows/ci.yml").alias("path"),
        content.alias("content"),
        F.lit("template").alias("generator_model"),
        generation_confidence(F.col("custom_commands")).alias("confidence"),
        (generated_at if generated_at is not None else F.lit(None).cast("timestamp"))
        .alias("generated_at"))
