"""Token counts, fill-in-middle and whitening, against the tokenizer, plain Python and numpy.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from vigia.llm import fill_in_middle, token_counts, whitening

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
SNIPPETS = ["a", "b", " ", "  ", "the", "ing", "中", "①", "\n", "é", "é", "🤦🏽", "aaaa", "==", "0", "▁", "<s>", "\x00", "    "]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(9)
    found = [None, "", " ", "x", "é", "🤦🏽", "a<P>b", "<M>", "a" * 50_000, " " * 50_000, "①" * 20_000, "the cat sat\n" * 4_000]
    for _ in range(150):
        some = rng.sample(SNIPPETS, 4)
        found.append("".join(rng.choice(some) * rng.randint(1, 30) for _ in range(rng.randint(1, 60))))
    return list(enumerate([*found, *found[:20]])) + [(None, "no id"), (None, None), (3, "x")]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    """With further columns named like those that the operators add."""
    rows = [(i, t, "n", 0, "o") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, form string, n_tokens int, output string").repartition(3).cache()


def test_joined_chunks_equal_whole_texts(odd_texts):
    model = token_counts.load_model(MODEL_PATH)
    rng = random.Random(1)
    for _, text in odd_texts:
        if text and len(text) < 20_000:
            chunk = rng.randint(8, 80)
            assert token_counts.count_long(model, text, chunk, rng.randint(1, chunk - 4)) == len(model.encode(text))


def test_token_counts(odd_docs, odd_texts):
    model = token_counts.load_model(MODEL_PATH)
    got = token_counts.token_counts(odd_docs, MODEL_PATH, limit=500, chunk=1000, overlap=50).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in odd_texts]
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((*row, row[2] > 500)) for row in want)


def _cut_by_hand(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, whether, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or whether % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < 20:
        return len(text), "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(odd_docs, odd_texts):
    made = fill_in_middle.fill_in_middle(odd_docs).withColumn("restored", fill_in_middle.restored_text("output", "form"))
    want = [(i, *_cut_by_hand(i, t or ""), t or "") for i, t in odd_texts]
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    assert sorted(map(repr, map(tuple, made.collect()))) == sorted(map(repr, want))


def test_cuts_in_part_of_an_array():
    texts = pa.array(["é" * 30, None, "ab中🤦", "", "zé"])[2:]
    ends = fill_in_middle.CharacterEnds(fill_in_middle._bytes_and_bounds(texts)[0])
    assert ends.after(np.arange(1, 7)).tolist() == [1, 2, 5, 9, 10, 12]
    assert ends.before(np.array([0, 2, 9, 12])).tolist() == [0, 2, 4, 6]


def _whitened_by_hand(vectors, components):
    x = np.floor(64 * np.array(vectors, float))
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:components]
    return fit, (x - fit.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 8)) * [5, 4, 3, 2, 1, 1, 0.5, 0.2]).round(3)
    vectors = [*vectors.tolist(), *vectors[:50].tolist()]
    odd = [None, [], [None] * 8, [float("nan")] + [0.0] * 7, [float("-inf")] + [0.0] * 7]
    table = spark.createDataFrame([(i, v, 5) for i, v in enumerate([*vectors, *odd])], "id int, v array<double>, n int")
    got = whitening.whitened_vectors(table, "v", components=5).toPandas().sort_values(["id", "component"])
    fit, white, explained = _whitened_by_hand(vectors, 5)
    assert len(got) == len(vectors) * 5 and set(got["n"]) == {len(fit)}
    ours = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.abs(ours * np.sign(ours[0]) - white * np.sign(white[0])).max() < 1e-9
    assert np.allclose(got["explained"][:5], explained, rtol=1e-12)
    assert got["identity_error"].max() < 1e-12
    exact = ((len(fit) * np.floor(64 * np.array(vectors)) - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int)
    assert got["deviation"].tolist() == np.repeat(exact, 5).tolist()


def test_equal_and_missing_variances(spark):
    """A cross has equal variances in two directions and none in the third."""
    points = [(1.0, 0.0, 2.0), (-1.0, 0.0, 2.0), (0.0, 1.0, 2.0), (0.0, -1.0, 2.0)]
    table = spark.createDataFrame([(i, list(p)) for i, p in enumerate(points)], "id int, v array<double>")
    got = whitening.whitened_vectors(table, "v").collect()
    assert len(got) == 8 and all(r["explained"] == 0.5 and r["identity_error"] < 1e-12 for r in got)
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whitened_vectors(spark.createDataFrame(rows, "id int, v array<double>"), "v").collect() == []


def test_roots_and_vectors_are_exact():
    """A matrix whose roots 1, 2, 3 + 10^-9 and 3 lie closer than doubles of its size could tell apart."""
    scale = 10**18
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    roots = [4 * scale, 8 * scale, 12 * scale + 4 * 10**9, 12 * scale]
    matrix = turn @ np.diag([r // 4 for r in roots]) @ turn
    polynomial = [1]
    for root in roots:
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    prime = 2**31 - 1
    assert whitening.polynomial_modulo(matrix, prime).tolist() == [c % prime for c in polynomial]
    found = whitening.largest_roots(polynomial, 4)
    assert found == sorted((root << whitening.ROOT_BITS for root in roots), reverse=True)
    vectors = whitening.null_vectors(matrix, found)
    assert np.abs(np.abs(vectors) - 0.5).max() < 1e-15
