"""Operators over whole corpora against brute force on small made-up rows."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rivulet.llm import decontaminate, graph, quality, repeats, shards, similar
from rivulet.session import shared_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_docs(seed: int, n: int = 60) -> list[tuple]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeinorstüß", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(k: int) -> list[str]:
        return rng.choices(vocabulary, k=k)

    passage = prose(70)
    texts: list = [None, "", " \n ", "one", "one", "One two", "one two", "x" * 3000, "x" * 2000]
    for _ in range(n):
        words = prose(rng.choice((3, 20, 80, 300)))
        texts.append(" ".join(words))
        kind = rng.randrange(4)
        if kind == 0:
            texts.append(texts[-1])
        elif kind == 1:
            for _ in range(rng.randrange(6)):
                words = list(words)
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
                texts.append(" ".join(words))
        elif kind == 2:
            texts.append(" ".join(prose(40) + passage + prose(rng.randrange(60))))
    return [(i, t, "extra") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, uid string").repartition(3)


@pytest.mark.parametrize(("seed", "length", "percent"), [(1, 4, 85), (2, 5, 80), (3, 2, 50)])
def test_similar_groups_lose_no_link(spark, seed, length, percent):
    rows = made_up_docs(seed)
    sets = {}
    for doc_id, text, _ in rows:
        w = WORDS.findall((text or "").lower())
        sets[doc_id] = {tuple(w[i : i + length]) for i in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(frame(spark, rows), length, percent).collect()}
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("seed", "length"), [(1, 400), (2, 100)])
def test_repeated_bytes(spark, seed, length):
    rows = made_up_docs(seed)
    data = {d: (t or "").encode() for d, t, _ in rows}
    seen = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, rows), length).collect()}
    removed = 0
    for doc_id, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
        removed += int(gone.sum())
    assert removed
    cut = repeats.cut_repeats(frame(spark, rows), length)
    assert cut.columns == ["doc_id", "text", "uid"] and cut.count() == len(rows)


def test_long_texts_are_hashed_in_little_memory():
    texts = pa.array([random.Random(8).randbytes(2 << 20)])
    tracemalloc.start()
    found = repeats.anchored_runs(texts, 200, 64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["high"][-1] == (2 << 20) - 200
    assert peak < 40 << 20


def test_one_copy_of_repeated_rows_keeps_its_text(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (None, b, "x"), (None, b, "x"), (5, c, "x"), (None, c, "x"), (4, c, "x"), (4, d, "x")]
    kept = corpus_pipeline.near_duplicates(spark, frame(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "uid"]
    got = corpus_pipeline.repeated_passages(spark, kept, "").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter([(1, a), (None, b), (4, c), (4, d)])


def test_whole_pipeline_leaves_only_its_result_on_disk(spark, small_dir):
    def tables():
        folder = f"{shared_dir(spark)}/rivulet".removeprefix("file:")
        return {path for path, _, files in os.walk(folder) if any(f.endswith(".parquet") for f in files)}

    before = tables()
    got = corpus_pipeline.run(spark, small_dir)
    assert 0 < got.count() < spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert tables() - before == {got.materialized_path.removeprefix("file:")}


def test_stages_keep_columns_of_any_name(spark):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("aeinorst", k=6)) for _ in range(80)) for _ in range(3)]
    texts.append(" ".join([*texts[0].split()[:40], *texts[1].split()[40:]]))
    rows = [(i, t, "en", len(t or ""), i, {"k": i}, [i]) for i, t in enumerate([*texts, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_chars int, spans int, uid map<string,int>, `a.b` array<int>")
    kept = corpus_pipeline.near_duplicates(spark, docs, "")
    assert kept.schema.names == docs.schema.names
    assert {r.doc_id: r for r in kept.collect()} == {r.doc_id: r for r in docs.collect()}
    cut = corpus_pipeline.repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    got = {r.doc_id: r for r in cut.collect()}
    assert got[3].text.strip() == "" and got[2].text == texts[2] and got[4].text is None
    assert all(r.n_chars == len(r.text or "") for r in got.values() if r.text is not None)
    assert [(r.row, r.spans, r.uid, r["a.b"]) for _, r in sorted(got.items())] == [("en", i, {"k": i}, [i]) for i in range(6)]


def test_corpus_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (
        similar.similar_groups(docs),
        repeats.remove_repeats(docs),
        shards.assign_shards(docs),
        quality.judge_quality(docs),
        decontaminate.find_leaks(docs, items),
    ):
        assert out.count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70)]
    got = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 60: 50}


def test_minimax_cuts():
    rng = random.Random(5)
    for _ in range(200):
        sizes = np.array([rng.randrange(20) for _ in range(rng.randint(1, 9))])
        k = rng.randint(1, 4)
        cuts = shards.cut_points(sizes, k)
        greatest = max(int(p.sum()) for p in np.split(sizes, cuts))

        def least(rest, k):
            if k == 1:
                return sum(rest)
            return min(max(sum(rest[:i]), least(rest[i:], k - 1)) for i in range(len(rest) + 1))

        assert len(cuts) == k - 1 and greatest == least(sizes.tolist(), k)


def test_shards_keep_equal_texts_together(spark):
    rows = made_up_docs(7) * 2
    got = shards.assign_shards(frame(spark, rows), 4).toPandas()
    assert len(got) == len(rows)
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()


def test_changed_questions_are_found(spark):
    # Made-up questions; the third document changes their values inconsistently.
    question = "A train leaves Oslo at 9 and needs 45 minutes for 60 km, how long does it need for 60 km more after 9 then?"
    docs = [
        (1, f"Some text before it. {question} And after.", ""),
        (2, question.replace("60", "80").replace("Oslo", "Rome").replace("45", "30"), ""),
        (3, question.replace("60 km more", "70 km more"), ""),
        (4, "Nothing of the kind stands in this text, which is about something else entirely.", ""),
        (5, None, ""),
        (None, question, ""),
    ]
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_leaks(frame(spark, docs), items).collect()}
    assert got == {(1, 7): False, (2, 7): True}


def leaks(spark, docs, item):
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    rows = frame(spark, [(i, t, "") for i, t in enumerate(docs)])
    return {r.doc_id: (r.share, r.changed) for r in decontaminate.find_leaks(rows, items).collect()}


def test_changed_names_that_open_sentences(spark):
    # Made-up questions; in the third, one opener is another word.
    question = "Tom has 3 apples and buys 5 more. Tom eats 2 of them. How many apples does Tom have now?"
    changed = question.replace("Tom", "Anna").replace("3", "4")
    got = leaks(spark, [question, f"Some text. {changed}", question.replace("How many", "So many")], question)
    assert got == {0: (1.0, False), 1: (1.0, True), 2: (1.0, True)}
    plain = "The old mill stands by the river and turns. Is the water high enough today."
    assert leaks(spark, [plain.lower()], plain) == {0: (1.0, False)}


def test_added_and_removed_words(spark):
    # A made-up question of 39 words.
    question = (
        "a farmer from Oslo keeps 12 brown cows and 7 white goats on a field behind the old mill "
        "and sells 3 of the cows at the market so how many animals are left on the field when evening comes"
    )
    docs = [
        question.replace("old mill and", "old mill and then"),
        question.replace("and sells", "sells"),
        question.replace("Oslo", "New York"),
        question.replace("goats on", "small goats on").replace("12", "15"),
        question.split(" behind ")[0],
    ]
    got = leaks(spark, docs, question)
    assert {k: v[1] for k, v in got.items()} == {0: False, 1: False, 2: True, 3: True}


def test_items_full_of_numbers_or_names(spark):
    # Made-up questions.
    row = "2 5 8 11 14 17 20 23 26 29 what comes next in this row?"
    docs = [f"Now think. {row} Take your time.", row.replace("11", "12"), "26 29 what comes next in this row?"]
    assert leaks(spark, docs, row) == {0: (1.0, False)}
    short = "What is the longest river of the continent?"
    assert leaks(spark, [f"they ask {short.lower()}"], short) == {0: (1.0, False)}
    names = "Is Anna Berg or Carl Dahl older?"
    assert leaks(spark, [f"Tell me: {names}", names.replace("Carl", "Emil")], names) == {0: (1.0, False)}


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    syllables = "an be co de en fi go ha in ka lo mi no".split()
    rows = [
        (i, " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(60, 200))), "xx")
        for i in range(80)
    ]
    # Made-up junk: letters in an order that the others never have.
    rows.append((100, " ".join("".join(rng.choices("qzxwvj", k=5)) for _ in range(100)), "xx"))
    rows.append((101, "same words here " * 40 + "\n# a | b\n# a | b\n\n", "xx"))
    rows += [(102, None, None), (103, "short", None), (104, "", "xx"), (105, " \n ", "xx"), (106, None, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    few_held = {r.doc_id: r for r in quality.judge_quality(docs, most_common=20).collect()}
    for doc_id, row in got.items():
        assert row.log_perplexity == pytest.approx(few_held[doc_id].log_perplexity)
        assert row.kept == few_held[doc_id].kept
    assert sum(got[i].kept for i in range(80)) >= 79
    assert not any(got[i].kept for i in range(100, 107)) and not got[100].base_failed
    junk = got[101]
    assert (junk.n_words, junk.n_symbols, junk.n_dup_lines, junk.base_failed) == (128, 4, 1, True)
    for doc_id, text, _ in rows:
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert got[doc_id].n_repeat_words == len(inside)
        assert got[doc_id].word_chars == sum(map(len, words))


def test_unusual_texts_leave_the_band(spark):
    rng = random.Random(8)
    syllables = "an be co de en fi go ha in ka lo mi no".split()
    rows = []
    for i in range(140):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(150)]
        # Made-up junk words, more of them in each later text.
        for k in range(max(i - 100, 0) // 2):
            words[7 * k] = "".join(rng.choices("qzxwvj", k=3))
        rows.append((i, " ".join(words), "xx"))
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    scale = np.sqrt(got["word_chars"].clip(upper=2000) / 1000)
    rounded = got["log_perplexity"].round(3)
    spread = 1.4826 * ((rounded - rounded.median()).abs() * scale).round(4).median()
    deviation = (got["log_perplexity"] - rounded.median()) * scale / spread
    assert deviation.between(4.6, 5.4).any()
    assert not got["kept"][deviation > 4.6].any() and not got["kept"][deviation < -3.1].any()
    assert got["kept"][deviation.between(-2.9, 4.4)].all()


def test_ngram_counts(spark):
    texts = ["ab ab", "é" * 999 + "\tab", "abc" * 700, None, "", "😀"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    got = {r.code: r.n for r in quality.count_ngrams(rows).collect()}
    padded = [quality.START * 3 + w + quality.END for t in texts for w in (t or "").split()]
    grams = Counter(w[k : k + 4] for w in padded for k in range(len(w) - 3))
    codes = {sum((ord(c) & 0xFFFF) << 16 * (3 - i) for i, c in enumerate(g)): n for g, n in grams.items()}
    assert got == codes
