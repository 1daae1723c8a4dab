"""Shred workflow YAML into a typed struct, one Arrow batch at a time.

Spark has no YAML reader, so this is the one place where Python runs per
document.  It runs inside ``mapInArrow`` on the executors: each task parses
its own partition's documents with PyYAML's safe loader (the C loader when
available) and returns fixed-depth fields only -- presence flags, kinds,
counts and the few strings the rules need -- so every audit rule downstream
is an ordinary Spark expression.  A document that fails to parse becomes a
row with ``syntax_ok = false`` and the error text; it never fails the task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_BIGINT = 2**63 - 1

STEP_TYPE = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("is_mapping", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("uses", T.StringType()),
    T.StructField("run", T.StringType()),
])
AXIS_TYPE = T.StructType([
    T.StructField("axis_no", T.IntegerType()),
    T.StructField("axis", T.StringType()),
    T.StructField("size", T.IntegerType()),
])
JOB_TYPE = T.StructType([
    T.StructField("job_no", T.IntegerType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("is_mapping", T.BooleanType()),
    T.StructField("has_runs_on", T.BooleanType()),
    T.StructField("has_timeout", T.BooleanType()),
    T.StructField("steps_kind", T.StringType()),
    T.StructField("step_count", T.IntegerType()),
    T.StructField("has_cache_step", T.BooleanType()),
    T.StructField("has_matrix", T.BooleanType()),
    T.StructField("combinations", T.LongType()),
    T.StructField("write_scopes", T.ArrayType(T.StringType())),
    T.StructField("steps", T.ArrayType(STEP_TYPE)),
    T.StructField("matrix_axes", T.ArrayType(AXIS_TYPE)),
    T.StructField("uses", T.StringType()),
])
DOC_TYPE = T.StructType([
    T.StructField("syntax_ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("is_mapping", T.BooleanType()),
    T.StructField("has_on", T.BooleanType()),
    T.StructField("on_is_bare", T.BooleanType()),
    T.StructField("jobs_state", T.StringType()),
    T.StructField("jobs", T.ArrayType(JOB_TYPE)),
])


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string(),
            T.BooleanType: pa.bool_(), T.DoubleType: pa.float64()}[type(dt)]


def _text(value: Any) -> str | None:
    return value if isinstance(value, str) else None


def _key_text(key: Any) -> str:
    return key if isinstance(key, str) else str(key)


def _steps_kind(job: dict) -> str:
    if "steps" not in job:
        return "missing"
    steps = job["steps"]
    if isinstance(steps, list):
        return "list" if steps else "empty"
    return "other"


def _job(job_no: int, name: Any, job: Any) -> dict:
    row: dict[str, Any] = {"job_no": job_no, "job_name": _key_text(name),
                           "is_mapping": isinstance(job, dict)}
    if not isinstance(job, dict):
        return row
    steps = job.get("steps")
    step_list = steps if isinstance(steps, list) else []
    strategy = job.get("strategy")
    matrix = strategy.get("matrix") if isinstance(strategy, dict) else None
    combinations = None
    axes = []
    if isinstance(matrix, dict):
        combinations = 1
        for axis_no, (axis, values) in enumerate(matrix.items(), start=1):
            size = len(values) if isinstance(values, list) else None
            axes.append({"axis_no": axis_no, "axis": _key_text(axis), "size": size})
            if size is not None:
                combinations *= size
        combinations = min(combinations, MAX_BIGINT)
    perms = job.get("permissions")
    scopes = sorted(_key_text(k) for k, v in perms.items() if v == "write"
                    and isinstance(v, str)) if isinstance(perms, dict) else []
    row.update({
        "has_runs_on": "runs-on" in job,
        "has_timeout": "timeout-minutes" in job,
        "steps_kind": _steps_kind(job),
        "step_count": len(step_list),
        "has_cache_step": any(isinstance(s, dict) and isinstance(s.get("uses"), str)
                              and s["uses"].startswith("actions/cache") for s in step_list),
        "has_matrix": isinstance(matrix, dict),
        "combinations": combinations,
        "write_scopes": scopes,
        "steps": [{"step_no": i, "is_mapping": isinstance(s, dict),
                   "name": _text(s.get("name")) if isinstance(s, dict) else None,
                   "uses": _text(s.get("uses")) if isinstance(s, dict) else None,
                   "run": _text(s.get("run")) if isinstance(s, dict) else None}
                  for i, s in enumerate(step_list, start=1)],
        "matrix_axes": axes,
        "uses": _text(job.get("uses")),
    })
    return row


def _loader():
    import yaml
    return getattr(yaml, "CSafeLoader", yaml.SafeLoader)


def shred_document(text: str | None, loader=None) -> dict:
    """Parse one document; never raises: whatever cannot be parsed or described is a syntax error row."""
    import yaml
    try:
        return _describe(yaml.load(text if text is not None else "", Loader=loader or _loader()))
    except Exception as exc:
        return {"syntax_ok": False, "error": f"{type(exc).__name__}: {exc}"}


def _describe(doc: Any) -> dict:
    is_mapping = isinstance(doc, dict)
    d = doc if is_mapping else {}
    bare_on = any(k is True for k in d)
    out: dict[str, Any] = {"syntax_ok": True, "is_mapping": is_mapping,
                           "has_on": "on" in d or bare_on,
                           "on_is_bare": bare_on and "on" not in d}
    if "jobs" not in d:
        out["jobs_state"] = "absent"
    elif d["jobs"] is None:
        out["jobs_state"] = "null"
    elif not isinstance(d["jobs"], dict):
        out["jobs_state"] = "other"
    elif not d["jobs"]:
        out["jobs_state"] = "empty"
    else:
        out["jobs_state"] = "mapping"
        out["jobs"] = [_job(i, k, v) for i, (k, v) in enumerate(d["jobs"].items(), start=1)]
    return out


def ship_by_value() -> None:
    """Serialise this module's functions with the task instead of importing them.

    Executors then need only PyYAML and pyarrow, not this package.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the session's shuffle partitions.

    Parsing is CPU-bound Python and costs far more than moving the documents; a
    table stored as a few large files would otherwise parse on a few cores.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def shred(df: DataFrame, content_col: str = "content", out_col: str = "doc") -> DataFrame:
    """Append a ``doc`` struct (see ``DOC_TYPE``) parsed from ``content_col``.

    Other columns pass through unchanged; they must be of simple types.
    """
    ship_by_value()
    df = spread(df)
    out_schema = T.StructType([*df.schema.fields, T.StructField(out_col, DOC_TYPE)])
    doc_arrow = _arrow_type(DOC_TYPE)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loader = _loader()
        for batch in batches:
            texts = batch.column(content_col).to_pylist()
            docs = pa.array([shred_document(t, loader) for t in texts], type=doc_arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, docs],
                                             names=[*batch.schema.names, out_col])

    return df.mapInArrow(parse_batches, out_schema)
