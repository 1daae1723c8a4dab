"""Shared lines, hard negatives and token alignment against direct evaluations."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from runwright.llm import alignment, hard_negatives, line_dedup
from tests.conftest import data_dir

# Made up for the tests.
LONG = "This line is long enough to count."


def test_shared_lines_stay_in_the_last_document(spark):
    texts = [(1, f"{LONG}\nown words of the first document"), (2, f"  {LONG.upper()}\t\nshort\n{LONG}"), (3, LONG), (4, "short\nshort"),
             (5, None), (6, ""), (3, "another text under the same key"), (None, f"{LONG}\r\nend"), (None, None), (3, LONG)]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in texts], "doc_id long, text string, place string, high int")
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "kept_text", "n_lines", "n_dropped"]
    found = Counter((r.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in kept.collect())
    assert found == Counter([(1, "own words of the first document", 2, 1), (2, "short", 3, 2), (3, LONG, 1, 0), (3, LONG, 1, 0),
                             (3, "another text under the same key", 1, 0), (4, "short\nshort", 2, 0), (5, "", 1, 0), (6, "", 1, 0),
                             (None, "end", 2, 1), (None, "", 1, 0)])
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_shared_lines_equal_reference_sql(spark):
    import duckdb
    for folder in ("sf0.001", "odd"):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir(folder)}/documents.parquet'")
        expected = set(con.execute(line_dedup.LINES_KEPT_ONCE).fetchall())
        assert {tuple(r) for r in line_dedup.deduplicated_lines(spark, data_dir(folder)).collect()} == expected


def test_runs_skip_settled_keys_and_are_merged(spark):
    lines = spark.createDataFrame([(d, k) for d in range(40) for k in range(3) if d % (k + 1) == 0], "doc long, high long").selectExpr(
        "named_struct('id', doc, 'text', 0L) AS place", "0 AS at", "high", "0L AS low")
    runs = line_dedup.LineRuns(spark, enough=3, runs_a_level=2)
    for part in (30, 20, 10, 0):
        runs.add(lines.where(f"place.id >= {part} and place.id < {part + 10}"))
        if part == 20:
            assert sum(spark.table(r).agg({"documents": "sum"}).first()[0] for r in runs._runs()) == 10 + 5 + 4
    assert sum(map(len, runs.levels.values())) == 1
    assert {(r.high, r["last"].id) for r in runs.repeated().collect()} == {(0, 39), (1, 38), (2, 39)}
    runs.drop()


def direct_negatives(rows):
    """All pairs scored, for rows of (id, whole-number vector, label)."""
    out = []
    for i, (a, x, label) in enumerate(rows):
        if a % 50:
            continue
        scores = [int(sum(p * q for p, q in zip(x, y))) for _, y, _ in rows]
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == label][:5]:
            near = [j for j in order if rows[j][2] != label and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:3]
            out += [(a, rows[p][0], k + 1, rows[j][0], scores[p], scores[j]) for k, j in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 4096])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 3)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 2)
    random = np.random.default_rng(1)
    rows = [(k, [float(v) for v in random.integers(-3, 4, 3) / 256], k % 3) for k in range(300)]  # many ties
    odd = [(300, None, 1), (301, [0.1, None, 0.2], 1), (302, [float("nan")] * 3, 1), (303, [float("inf"), 0.0, 0.0], 1), (350, [0.1] * 3, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, label int, row string")
    found = sorted(tuple(r) for r in hard_negatives.mine_negatives(docs, docs.vec_id % 50 == 0).collect())
    assert found == direct_negatives([(k, [round(256 * v) for v in x], label) for k, x, label in rows])


def test_hard_negatives_of_odd_vectors(spark):
    rows = [(0, [1e12, 1.0], 1), (1, [1e12], 1), (2, [0.7e12, 0.0], 2), (2, [0.6e12], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine_negatives(docs, docs.vec_id % 50 == 0).collect()
    assert [(r.rank, r.negative_id) for r in found] == [] or all(r.positive_score == 2 ** 63 - 1 for r in found)
    assert hard_negatives.mine_negatives(docs.limit(0), docs.vec_id % 50 == 0).count() == 0


def test_lists_are_left_early():
    vectors = np.vstack([np.eye(2)[[0] * 500 + [1] * 500] * np.arange(1000)[:, None], [[2000.0, 0.0]]])
    lists = hard_negatives.Lists(vectors, np.arange(1001))
    allowed = np.ones(1001, bool)
    assert lists.best(np.array([1.0, 0.0]), [(0, 10 ** 9), (100, 400)], 2, allowed) == [[(2000, 1000), (499, 499)], [(400, 400), (399, 399)]]


def direct_alignment(text):
    """Tokens of a whole text at once: numbers, groups and overlapping pairs."""
    a, b, a_bytes, b_bytes = alignment.load_tokenizers(os.environ["TOKENIZER_DIR"], alignment.BYTE_LEVEL, alignment.PIECES)
    if not text:
        return None
    raw = (" " + text).encode()
    places = []
    for ids, table in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)):
        at, spans = 0, []
        for k in ids:
            spans.append((at, at + len(table[k]), k))
            at += len(table[k])
        if b"".join(table[k] for k in ids) != raw:
            return None
        places.append(spans)
    cuts = sorted({e for _, e, _ in places[0]} & {e for _, e, _ in places[1]})
    groups = ["|".join(",".join(str(k) for _, e, k in spans if lo < e <= hi) for spans in places) for lo, hi in zip([0, *cuts], cuts)]
    links = [(k, m) for s, e, k in places[0] for t, f, m in places[1] if s < f and t < e]
    return [len(places[0]), len(places[1]), len(groups), len(links)], links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("looked_up", [0, 8, 1 << 20])
def test_alignment_equals_whole_texts(spark, looked_up):
    texts = [None, "", " ", "plain words, and more: it's don't", "  two  spaces \n\n and\tlines \r\n", "日本語の文章 と 한국어 😀😀 naïve café",
             "<|endoftext|> </s> <s> <0x41> a", "under▁score", "x  y 　z", "\u0007 bell \x1c sep", "word " * 300, "ﬁ ① K ́e", "plain words, and more: it's don't",
             "trailing ", "a▁b c", "é" * 50, "١٢٣ 12345678"]
    docs = spark.createDataFrame([(k % 15, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, a string")
    expected = [direct_alignment(t) for t in texts]
    n = Counter(link for e in expected if e for link in e[1])
    most = {}
    for (_, b), k in n.items():
        most[b] = max(most.get(b, 0), k)
    rows = Counter((k % 15, *e[0], sum(n[x] == most[x[1]] for x in e[1]), sum(n[x] for x in e[1]), e[2]) if e else (k % 15, *[0] * 6, "")
                   for k, e in enumerate(expected))
    found = alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"], looked_up=looked_up)
    assert Counter(tuple(r) for r in found.collect()) == rows
    assert alignment.align_tokens(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0
