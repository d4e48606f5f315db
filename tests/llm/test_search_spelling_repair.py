"""Top-k search, spelling variants and conversation repair against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from conftest import check_against_sql, data_root
from rivulet.llm import repair, spelling, topk


def made_up_words(seed: int) -> list[str]:
    """Texts with misspelled words, made up for the test."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("abcdeié", k=rng.choice((6, 7, 8, 9, 70)))) for _ in range(30)]
    texts = []
    for _ in range(400):
        word = stems[min(int(rng.expovariate(0.3)), 29)]
        if rng.random() < 0.3:
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "x", "É", "a" + word[at])) + word[at + 1 :]
        texts.append(rng.choice(("{} 7", "a-{}", "{}")).format(rng.choice((word, word.upper()))))
    return [" ".join(texts[i : i + 5]) for i in range(0, 400, 5)]


@pytest.mark.parametrize("filter_bytes", [32 << 20, 64])
def test_spelling_variants(spark, filter_bytes):
    texts = made_up_words(filter_bytes)
    rows = [(t, i) for i, t in enumerate([*texts, None, "", "  ", "ab"])]
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected = {}
    for word, n in counts.items():
        others = sorted((other for other in counts if near(word, other)), key=lambda o: (-counts[o], o))
        form = others[0] if others and counts[others[0]] >= 3 * n else None
        expected[word] = (form, n, len(others), counts.get(form))

    def root(word):
        return root(expected[word][0]) if expected[word][0] else word

    docs = spark.createDataFrame(rows, "text string, word long").repartition(3)
    got = spelling.spelling_variants(docs, times=3, filter_bytes=filter_bytes).collect()
    assert any(r.form for r in got)
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == {
        (w, form, root(w), n, k, form_n) for w, (form, n, k, form_n) in expected.items()
    }
    assert len(got) == len(expected)


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def best_by_sorting(vectors: dict, every: int, k: int) -> set:
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in vectors.items()}
    rows = set()
    for i in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        rows |= {(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:k])}
    return rows


@pytest.mark.parametrize("block_rows", [topk.BLOCK_ROWS, 40])
def test_exact_search_with_ties_and_odd_vectors(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(block_rows)
    centres = rng.normal(size=(5, 12)) / 3
    rows = [(i, (centres[i % 5] + rng.normal(size=12) / 30).tolist(), i) for i in range(200)]
    rows += [(200 + i, rows[i % 3][1], 0) for i in range(20)] + [(220, [0.0] * 12, 0), (221, [900.0] + [0.0] * 11, 0)]
    good = {i: v for i, v, _ in rows}
    one = rows[0][1][:11]
    odd = [(300, None, 0), (310, [], 0), (320, [*one, None], 0), (330, [*one, float("nan")], 0), (340, one, 0)]
    odd += [(350, [*one, float("inf")], 0), (None, rows[0][1], 0), (10, rows[10][1], 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, block long").repartition(3)
    index = topk.build_index(table)
    got = topk.search(index, topk.indexed_vectors(index, 10), 4).collect()
    assert len(got) == 4 * 23
    assert {tuple(r) for r in got} == best_by_sorting(good, 10, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_embeddings_match_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    check_against_sql(topk.nearest_embeddings(spark, data_dir), data_dir, topk.NEAREST_EMBEDDINGS_SQL)


def test_search_in_few_or_no_vectors(spark):
    for rows in ([], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (1, [-3.0, 1.0])]):
        index = topk.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        got = topk.search(index, topk.indexed_vectors(index, 1), 5)
        assert {tuple(r) for r in got.collect()} == best_by_sorting(dict(rows), 1, 5)


def cheapest(turns: list[tuple], i: int = 0, state: str = "", added: int = 0, memo=None) -> tuple:
    """Cost, edits and turns of the best repair from turn i on, by trying all."""
    memo = {} if memo is None else memo
    key = (i, state, added)
    if key in memo:
        return memo[key]
    options = []
    following = {"": "u", "s": "u", "u": "a", "a": "u"}[state]
    name = {"u": "user", "a": "assistant"}[following]

    def then(letter, cost, turn, *rest):
        c, letters, kept = cheapest(turns, *rest, memo)
        options.append((c + cost, letter + letters, turn + kept))

    if i == len(turns) and state in ("", "a"):
        options.append((0, "", ()))
    if added < 2:
        then("I", 2, (f"{name}:",), i, following, added + 1)
    if i < len(turns):
        role, text, fault = turns[i]
        then("D", 3, (), i + 1, state, 0)
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            if role[:1] == following or (role[:1] == "s" and state == ""):
                then("K", more, (f"{role}:{text}",), i + 1, role[:1], 0)
            then("R", 2 + more, (f"{name}:{text}",), i + 1, following, 0)
    memo[key] = min(options) if options else (10**9, "", ())
    return memo[key]


def summary_by_trying(rows: list[tuple]) -> tuple:
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns, seen, faults = [], set(), Counter()
    for _, role, text in rows:
        visible = re.findall("[^\x20\x09-\x0d]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        faults[fault] += 1
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = cheapest(turns)
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_repaired_conversations(spark):
    """Damaged conversations, made up for the test; some are long, some empty."""
    rng = random.Random(4)
    said = ["Yes.", "No!", "and then", " \n ", "", None, "Why? ", "é.", "ok"]
    roles = ["user", "assistant", "system", "umpire", "tool", "", None]
    conversations = {}
    for conv_id in range(300):
        rows = []
        for turn in range(rng.choice((0, 1, 2, 3, 5, 8, 8, 120))):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.7 else rng.choice(roles)
            text = f"{turn} {rng.choice(said)}" if rng.random() < 0.6 else rng.choice(said)
            rows.append((rng.choice((None, turn, turn, turn, turn + 1)), role, text))
        conversations[conv_id] = rows
    table = [(c, *row, 1) for c, rows in conversations.items() for row in rows]
    turns = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, place long").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = repair.repair_summary(repair.repair_conversations(turns), ids).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: summary_by_trying(rows) for c, rows in conversations.items()}


def test_repair_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(empty).collect() == []
    assert repair.repair_summary(repair.repair_conversations(empty), empty).collect() == []
