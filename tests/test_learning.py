"""The strategy-confidence model against its held-out baseline.

The baseline predicts each fix's success rate over the training attempts
(the overall rate for fixes not seen in training), clipped to [0.01, 0.99];
the model must not have a higher mean log loss on the test attempts.
"""

from __future__ import annotations

import math

import pytest

from runwright.operators.learn import FEATURES, effects
from runwright.plans import agent, composite
from tests.conftest import data_dir


def _clip(p: float) -> float:
    return min(max(p, 0.01), 0.99)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_model_is_no_worse_than_fix_rates(spark, folder):
    d = data_dir(folder)
    pred = composite.learn_strategy_confidence(spark, d).toPandas()
    out = agent._outcomes(spark, d).toPandas()
    out = out[out.resulted_in_success.notna()].copy()
    out["fix"] = out.commit_message.str.split("\n").str[0].str.strip()
    out["y"] = out.resulted_in_success.astype(float)
    test_keys = set(zip(pred.repo_id, pred.commit_sha))
    is_test = [(r, c) in test_keys for r, c in zip(out.repo_id, out.commit_sha)]
    train, test = out[[not x for x in is_test]], out[is_test]
    assert len(test) == len(pred) and len(train) > 0
    assert train.committed_at.max() <= test.committed_at.min()
    rates = train.groupby("fix").y.mean().to_dict()
    overall = train.y.mean()
    test = test.merge(pred, on=["repo_id", "commit_sha"])
    assert test.p_success.between(0, 1).all()

    def loss(p, y):
        p = _clip(p)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    base = sum(loss(rates.get(f, overall), y) for f, y in zip(test.fix, test.y)) / len(test)
    model = sum(loss(p, y) for p, y in zip(test.p_success, test.y)) / len(test)
    assert model <= base + 1e-9


def test_only_sure_effects_move_the_prediction(spark):
    """Half of 400 attempts succeed; success follows one feature, and the other is unrelated to it."""
    rows = [(k, 0.0, float(k % 2), 1.0 if k % 2 else -1.0, 1.0 if k % 4 < 2 else -1.0, 0.0) for k in range(400)]
    found = effects(spark.createDataFrame(rows, ["repo_id", "start", "label", *FEATURES]))
    assert found[FEATURES[0]] > 1 and found[FEATURES[1]] == 0 and found[FEATURES[2]] == 0
    assert set(effects(spark.createDataFrame(rows[:4], ["repo_id", "start", "label", *FEATURES])).values()) == {0.0}
