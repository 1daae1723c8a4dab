"""Workflow patches against line-by-line Python versions, plus idempotence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runwright.operators import remediate as H
from tests.conftest import data_dir


def gradle_permission(text: str) -> str:
    if "chmod +x gradlew" in text:
        return text
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if "- name:" in line and any("./gradlew" in x for x in lines[i + 1:i + 5]):
            w = len(line) - len(line.lstrip())
            ins = [" " * w + "- name: Make gradlew executable", " " * w + "  run: chmod +x gradlew"]
            return "\n".join(lines[:i] + ins + lines[i:])
    return text


def flags_added(text: str) -> str:
    lines = text.split("\n")
    out = list(lines)
    for i in range(1, len(lines)):
        prev, cur = lines[i - 1], lines[i]
        if ("- name:" in prev and "test" in prev.lower() and "run:" in cur and "./gradlew" in cur
                and "test" in cur and "--continue" not in cur):
            out[i] = cur.replace("test", "test --continue --no-daemon")
    return "\n".join(out)


def remove_build_step(text: str) -> str:
    out, skipping = [], False
    for line in text.split("\n"):
        s = line.strip()
        starts = "- name:" in line and "build package" in line.lower()
        ends = s == "" or s.startswith("- name:") or s.startswith("strategy:")
        skipping = starts or (skipping and not ends)
        if not skipping:
            out.append(line)
    return "\n".join(out)


def java_version(text: str) -> str:
    return text.replace("java-version: '11'", "java-version: '17'").replace(
        "java-version: '21'", "java-version: '17'")


CASES = [(H.patch_gradle_permission, gradle_permission), (H.patch_test_flags, flags_added),
         (H.patch_remove_build_step, remove_build_step), (H.patch_java_version, java_version)]

# A made-up Gradle workflow: one job, five steps, three Java versions.
GRADLE_DOC = """name: Java CI
on: [push]
jobs:
  build:
    runs-on: ubuntu-latest
    strategy:
      matrix:
        java: ['11', '17', '21']
    steps:
    - name: Checkout
      uses: actions/checkout@v4
    - name: Set up JDK 17
      uses: actions/setup-java@v4
      with:
        java-version: '17'
        distribution: 'temurin'
    - name: Cache Gradle packages
      uses: actions/cache@v4
      with:
        path: ~/.gradle/caches
        key: gradle
    - name: Run tests
      run: ./gradlew test
    - name: Build package
      run: ./gradlew build
"""


@pytest.fixture(scope="module")
def corpus(spark):
    wf = spark.read.parquet(data_dir("sf0.01") + "/workflows.parquet").select("workflow_id", "content")
    extra = spark.createDataFrame([(1, GRADLE_DOC), (2, GRADLE_DOC.replace("\n", "\r\n")),
                                   (3, ""), (4, "- name: Build package\n  run: x\n\r\n- name: y"),
                                   (5, "a\n- name: Build package\n  run: x"),
                                   (6, "- name: Build Package\n x\n  - name: build package\n y\nz"),
                                   (7, "a\n- name: Build package\n"),
                                   (8, "x - name: BUILD PACKAGE\n \t \n- name: build package\n"
                                       "  foo - name: build package\n  strategy: m\n  run: y\n"),
                                   (9, "- name: Build package")],
                                  "workflow_id long, content string")
    return wf.unionByName(extra).cache()


@pytest.mark.parametrize("patch,reference", CASES, ids=[c[1].__name__ for c in CASES])
def test_patch_matches_line_version(corpus, patch, reference):
    rows = corpus.select("workflow_id", "content", patch(F.col("content")).alias("p")).collect()
    for r in rows:
        assert r.p == reference(r.content), r.workflow_id


@pytest.mark.parametrize("patch,reference", CASES, ids=[c[1].__name__ for c in CASES])
def test_patch_is_idempotent(corpus, patch, reference):
    once = corpus.select("workflow_id", patch(F.col("content")).alias("c"))
    twice = once.select("workflow_id", "c", patch(F.col("c")).alias("c2"))
    assert twice.where("c <> c2").count() == 0


def test_gradle_step_goes_before_first_wrapper_step(spark):
    df = spark.createDataFrame([(GRADLE_DOC,)], "content string")
    out = df.select(H.patch_gradle_permission(F.col("content")).alias("c")).first().c.split("\n")
    i = out.index("    - name: Make gradlew executable")
    assert out[i + 1] == "      run: chmod +x gradlew"
    assert len(out) == len(GRADLE_DOC.split("\n")) + 2


def test_attempt_number_takes_first_positive_line(spark):
    # Made-up commit messages.
    df = spark.createDataFrame([("fix: a\n\nHealing attempt #0\nHealing attempt #2",),
                                ("fix: b\r\n\r\nHealing attempt #3\r\n",),
                                ("Healing attempt #x",), (None,)], "m string")
    got = [r.n for r in df.select(H.attempt_number(F.col("m")).alias("n")).collect()]
    assert got == [2, 3, None, None]
