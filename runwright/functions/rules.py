"""Rule tables shared by the operators.

These values define the results: they must stay exactly as written.  Each
table is plain data in its natural order; operators turn them into ordered
``CASE WHEN`` chains or small literal DataFrames, so the rules run inside the
JVM with whole-stage code generation and no Python per row.
"""

from __future__ import annotations

# Failure classification: failure type and its regular expressions, in
# priority order.  Matched unanchored against lower(step_name + ' ' + message);
# a match gives confidence 0.8.
FAILURE_PATTERNS: list[tuple[str, list[str]]] = [
    ("dependency_error", [
        r"could not find .*package",
        r"no matching distribution found",
        r"module .* has no attribute",
        r"cannot find module",
        r"error: package .* does not exist",
        r"failed to resolve",
        r"unresolved reference",
    ]),
    ("build_error", [
        r"compilation failed",
        r"build failed",
        r"syntax error",
        r"cannot find symbol",
        r"undefined reference",
        r"gradlew: not found",
        r"permission denied.*gradlew",
    ]),
    ("test_failure", [
        r"test.*failed",
        r"assertion.*failed",
        r"\d+ failed.*\d+ passed",
        r"expected .* but got",
    ]),
    ("workflow_misconfiguration", [
        r"invalid workflow file",
        r"unknown action",
        r"required.*not found",
        r"unable to locate.*action",
    ]),
    ("secret_error", [
        r"credentials.*not found",
        r"authentication failed",
        r"unauthorized",
    ]),
]
PATTERN_CONFIDENCE = 0.8

# Step-name keyword fallback (confidence 0.6), in order: keywords, failure type.
STEP_NAME_KEYWORDS: list[tuple[list[str], str]] = [
    (["test"], "test_failure"),
    (["build", "compile"], "build_error"),
    (["install", "dependencies"], "dependency_error"),
]
KEYWORD_CONFIDENCE = 0.6
UNKNOWN_CONFIDENCE = 0.3

# Root cause per failure type; a build_error whose step name mentions the
# Gradle wrapper gets the wrapper-permission cause instead.
ROOT_CAUSES: dict[str, str] = {
    "build_error": "Build configuration or compilation issue",
    "dependency_error": "Missing or incompatible dependencies",
    "test_failure": "Test assertions failed or test environment issue",
    "workflow_misconfiguration": "GitHub Actions workflow configuration error",
    "secret_error": "Missing or invalid credentials/secrets",
    "unknown": "Unknown cause - manual investigation required",
}
GRADLEW_ROOT_CAUSE = "Gradle wrapper may not be executable (missing chmod +x gradlew)"

# Failure types that are never healed automatically.
NOT_HEALABLE_TYPES = ["secret_error", "transient", "flaky_test"]

# Placeholder failure for a failed run with no failed step.
PLACEHOLDER_NAME = "unknown"
PLACEHOLDER_MESSAGE = "Workflow failed but no specific error detected"

# Healing strategies: priority, strategy, lower-case substrings, fix type,
# strategy confidence.  Priorities 1-6 match substrings of
# lower(step_name + ' ' + message + ' ' + log_excerpt).
HEALING_STRATEGIES: list[tuple[int, str, list[str], str, float]] = [
    (1, "gradle_permission", ["gradlew", "permission denied", "command not found"],
     "add_step", 0.95),
    (2, "test_failure_gradle", ["test failed", "tests failed", "failures:", "assertion", "expected"],
     "skip_tests_temporarily", 0.70),
    (3, "python_dependency", ["no module named", "cannot import", "modulenotfounderror"],
     "modify_dependencies", 0.85),
    (4, "python_build_failure", ["build package", "python -m build", "no such file",
                                 "pyproject.toml", "setup.py"],
     "remove_build_step", 0.80),
    (5, "node_dependency", ["cannot find module", "error: cannot find package"],
     "modify_dependencies", 0.85),
    (6, "java_version", ["unsupported class version", "invalid target release"],
     "adjust_java_version", 0.90),
]
# Fallbacks by failure type, then model analysis.
GRADLE_FALLBACK = (7, "gradle_permission", "add_step", 0.90)
TEST_FALLBACK = (8, "test_failure_gradle", "skip_tests_temporarily", 0.70)
MODEL_FALLBACK = (9, "llm_analysis", "llm_patch", 0.60)

# Confidence recorded for the patch each strategy produces.
PATCH_CONFIDENCE: dict[str, float] = {
    "gradle_permission": 0.95,
    "test_failure_gradle": 0.75,
    "python_build_failure": 0.80,
    "java_version": 0.85,
    "model": 0.70,
}

# Workflow audit.
MAX_WORKFLOW_CHARS = 10240
MAX_MATRIX_COMBINATIONS = 10

# Inline secrets: pattern number, rule id, regex (case-insensitive, Unicode
# \w and \s).
SECRET_PATTERNS: list[tuple[int, str, str]] = [
    (1, "assignment", r"""(password|token|key|secret)\s*[:=]\s*["']?[\w\-/+]{20,}["']?"""),
    (2, "ghp", r"ghp_[a-zA-Z0-9]{36}"),
    (3, "github_pat", r"github_pat_[a-zA-Z0-9]{22}_[a-zA-Z0-9]{59}"),
]

# Deny-listed actions; '*' is a wildcard, matched after 'uses:'.
FORBIDDEN_ACTIONS = ["actions/github-script@*", "crazy-max/ghaction-github-runtime@*"]

# Deny-listed shell commands, matched as literal substrings.
FORBIDDEN_COMMANDS = ["curl | bash", "wget | sh", "rm -rf /"]

# Dangerous shell: pattern number, rule id, regex (case-sensitive).
DANGEROUS_SHELL_PATTERNS: list[tuple[int, str, str]] = [
    (1, "eval", r"eval\s+\$"),
    (2, "curl_subshell", r"\$\([^)]*curl[^)]*\)"),
    (3, "wget_pipe", r"wget.*\|.*sh"),
]

# Job permission scopes whose write access is a security finding.
WRITE_SCOPES = ["contents", "packages"]

# Risk scoring.
RISK_CATEGORIES: list[tuple[float, str]] = [(0.7, "critical"), (0.5, "high"), (0.3, "medium")]

# Confidence tiers for automatic changes (lower bounds are inclusive).
GATE_REJECT_BELOW = 0.6
GATE_HUMAN_BELOW = 0.7
GATE_PULL_REQUEST_BELOW = 0.9

# Healing budget and run discovery windows, in seconds.
MAX_HEALING_ATTEMPTS = 3
RUN_DISCOVERY_SECONDS = 300
RUN_COMPLETION_SECONDS = 600

# Log excerpts.
EXCERPT_LINES = 100
EXCERPT_CHARS = 2000
MODEL_LOG_CHARS = 1500
AUDIT_RESULT_CHARS = 500
ESCALATION_MESSAGE_CHARS = 100
