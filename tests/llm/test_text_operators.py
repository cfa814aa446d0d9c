"""Corpus operators against brute-force versions on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vistagrid.llm import near_vectors as near_vectors_module
from vistagrid.llm import repeated_text
from vistagrid.llm.chat import (ChatTemplate, digest_conversations, escape, format_conversations,
                                unescape)
from vistagrid.llm.contamination import find_contamination
from vistagrid.llm.languages import identify_languages, train_languages
from vistagrid.llm.licences import TEMPLATES, scan_licences
from vistagrid.llm.line_quality import LineModel, marginals, score_line_quality, train_line_quality
from vistagrid.llm.mixing import mix_sources, share_out
from vistagrid.llm.near_duplicates import near_duplicates
from vistagrid.llm.near_vectors import near_vectors
from vistagrid.llm.repeated_text import remove_repeated_text
from vistagrid.llm.sharding import assign_to_shards, lookup_table
from vistagrid.llm.suffix_array import suffix_array

#: Column names that operators use inside; they must not clash.
SCHEMA = "doc_id long, text string, lang string, source string, node string, value int, label int, id int"


def table(spark, rows):
    """Documents (id, text, lang, source) with further columns of clashing names."""
    return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), "x", 1, 2, 3) for r in rows], SCHEMA)


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ra", "to", "mi", "ne", "su", "lo"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(n))


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (None, "a text without an id")]


@pytest.fixture(scope="module")
def documents():
    """Texts with exact and edited copies, a shared passage, and odd rows."""
    draw, rows = random.Random(1), []
    passage = prose(99, 60)
    for i in range(30):
        words = prose(i, draw.choice([3, 8, 60, 200])).split()
        rows.append((10 * i, " ".join(words)))
        for k in range(1, 1 + i % 4):
            copy = list(words)
            for _ in range(k * k):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((10 * i + k, " ".join(copy).upper() if k == 2 else " ".join(copy)))
    rows += [(500 + i, f"{prose(300 + i, 40)} {passage} {prose(400 + i, 20)}") for i in range(5)]
    return rows + ODD


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.fixture(scope="module")
def long_documents():
    """Copies with more and more edits of texts whose shingles exceed every sketch, and of one short text."""
    draw, rows = random.Random(6), []
    for i in range(6):
        words = prose(600 + i, 700 if i else 150).split() + prose(99, 60).split()
        for k in range(12):
            copy = list(words)
            for _ in range(draw.choice([6, 14, 19, 22, 30]) if i else draw.choice([2, 4, 6])):
                copy[draw.randrange(len(copy))] = prose(draw.randrange(9999), 1) + "x"
            rows.append((100 * i + k, " ".join(copy)))
    return rows


@pytest.mark.parametrize("given", ["documents", "long_documents"])
def test_near_duplicates_equal_all_pairs(spark, request, given):
    documents = request.getfixturevalue(given)
    sets = {i: shingles(t) for i, t in documents if i is not None}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    assert len(set(want.values())) < len(want)
    got = near_duplicates(table(spark, documents)).collect()
    assert len(got) == len(documents)
    for row in got:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
            continue
        assert row["component_id"] == want[row["doc_id"]]
        assert row["n_shingles"] == len(sets[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_suffix_array_sorts_suffixes():
    draw = random.Random(2)
    for _ in range(300):
        s = [draw.randint(0, draw.randint(1, 4)) for _ in range(draw.randint(0, 40))]
        assert suffix_array(np.array(s, dtype=np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_repeated_text_equals_counting_all_strings(spark, documents, monkeypatch):
    rows = documents + [(950, prose(7, 200)), (950, prose(7, 200)), (960, "é" * 150 + prose(5, 60)),
                        (961, "z" * 500), (962, prose(70, 50) + "é" * 150)]
    texts = [(t or "").encode() for _, t in rows]
    counts = {}
    for t in texts:
        for i in range(len(t) - 199):
            counts[t[i:i + 200]] = counts.get(t[i:i + 200], 0) + 1
    want = []
    for (doc, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, dtype=bool)
        for i in range(len(t) - 199):
            if counts[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        rest = bytes(b for b, g in zip(t, gone) if not g)
        want.append((doc, len(t), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()))
    got = remove_repeated_text(table(spark, rows)).drop("kept_text").collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_repeated_rows_of_one_id_are_cut_like_others(spark):
    # One text 3,000 times under one id, and a document that shares only a part of it.
    base = prose(8, 300)
    part = base[200:1200]
    rows = spark.range(3000).select(F.lit(1).cast("long").alias("doc_id"), F.lit(base).alias("text")).unionByName(
        table(spark, [(2, f"{prose(9, 60)} {part} {prose(10, 60)}")]).select("doc_id", "text"))
    got = remove_repeated_text(rows).groupBy("doc_id", "n_removed", "n_spans").count().collect()
    removed = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["count"]) for r in got}
    assert len(got) == 2 and removed[1] == (len(base), 1, 3000)
    assert len(part) <= removed[2][0] <= len(part) + 2 and removed[2][1:] == (1, 1)


def test_runs_do_not_depend_on_block_size(monkeypatch):
    text = prose(3, 600).encode()
    covered = lambda: {int(p) for a, n in zip(*repeated_text.runs_of(text)[:2]) for p in range(a, a + n)}
    whole = covered()
    monkeypatch.setattr(repeated_text, "BLOCK", 500)
    assert covered() == whole == set(range(len(text) - 199))


@pytest.mark.parametrize("pivots", [near_vectors_module.PIVOT_SHARE, 3.0])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, pivots):
    monkeypatch.setattr(near_vectors_module, "PIVOT_SHARE", pivots)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 8))
    rows = [(i, (base[i % 40] * (1 + i % 3) + draw.normal(size=8) * (0.25 if i >= 40 else 0)).tolist())
            for i in range(60)]
    rows += [(100, rows[0][1]), (101, rows[0][1])]
    rows += [(300 + i, [x * (3 + i % 2) for x in rows[i % 15][1]]) for i in range(45)]  # equal directions
    odd = [(200, None), (201, []), (202, [0.0] * 8), (203, [float("nan")] * 8), (204, [None] + [1.0] * 7),
           (205, [float("inf")] + [1.0] * 7), (206, rows[0][1][:4])]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = [(a, b) for a in units for b in units if a != b and units[a] @ units[b] >= 0.95]
    want = components([*units, *(i for i, _ in odd)], linked)
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, cell int")
    for row in near_vectors(frame).collect():
        assert row["component_id"] == want[row["vec_id"]]
        assert row["n_links"] == sum(a == row["vec_id"] for a, _ in linked)


def test_licences(spark):
    rows = [(1, f"{prose(1, 30)}\nReleased under the MIT License.\n{prose(2, 30)}"), (2, TEMPLATES[2][1]),
            (3, "licensed under the APACHE license, version 2.0!"), (4, "Licensed under nothing at all by us"),
            (5, prose(3, 300)), *ODD]
    got = {(r["doc_id"], r["licence"]): r for r in scan_licences(table(spark, rows)).collect()}
    assert set(got) == {(1, "MIT"), (2, "MIT"), (3, "Apache-2.0")}
    assert got[1, "MIT"]["line"] == 1 and got[2, "MIT"]["line"] == -1 and got[3, "Apache-2.0"]["score"] == 1


def test_complete_licence_files(spark):
    # Every template of a whole licence as a file of many lines, below a copyright line made up for the test.
    whole = [(name, text) for name, text in TEMPLATES if len(text) > 700]
    assert {name for name, _ in whole} == {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Apache-2.0", "GPL-2.0",
                                           "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"}
    rows = [(i, f"Copyright (c) 2020 Some Body\n\n{text}") for i, (_, text) in enumerate(whole)]
    got = {r["doc_id"]: r["licence"] for r in scan_licences(table(spark, rows)).filter("line = -1").collect()}
    assert got == {i: name for i, (name, _) in enumerate(whole)}


def test_contamination_finds_copies_with_other_values(spark):
    ask = "One day {a} bought {n} kg of apples for 30 dollars and gave {b} 5 of the {n} apples. How many has {a} left?"
    items = spark.createDataFrame([(1, ask.format(a="Alice", b="Bob", n=12)), (2, "too short"), (3, None)],
                                  "item_id long, text string")
    rows = [(1, prose(1, 50) + " " + ask.format(a="Alice", b="Bob", n=12) + " " + prose(2, 50)),
            (2, ask.format(a="Carol", b="Dan", n=17)), (3, prose(4, 300)), *ODD]
    got = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_contamination(table(spark, rows), items).collect()}
    assert got == {(1, 1): True, (2, 1): False}


def test_languages(spark):
    words = {"aa": ["tan", "rett", "stol", "nor"], "bb": ["quia", "vex", "zuma", "pequi"]}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=20)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    model = train_languages(table(spark, rows))
    more = [(i + 1000, t.upper(), lang) for i, t, lang in rows] + [(1, None), (2, ""), (3, "12 + 3 = €"), (4, "漢字漢字")]
    got = {r["doc_id"]: r for r in identify_languages(table(spark, more), model).collect()}
    assert all(got[i]["lang_pred"] == lang and not got[i]["rejected"] for i, _, lang in more[:80])
    assert [got[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and got[4]["rejected"]
    assert train_languages(table(spark, [(1, "text")])) is None


def test_contamination_finds_short_questions(spark):
    # Questions made up for the test, of 2 to 12 words, some of them mostly numbers.
    asks = [prose(1000 + n, n) + "?" for n in range(2, 13)] + [
        "Sort 12 7 9 31 8 4 55 6 by size", "What is 2 + 3 * 4?"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    rows = [(100 * i + k, f"{prose(9 * k, 20)}. {ask} {prose(9 * k + 1, 20)}") for i, ask in enumerate(asks) for k in range(8)]
    rows.append((9999, "What is 5 + 3 * 4?"))
    got = {(r["doc_id"], r["item_id"]) for r in find_contamination(table(spark, rows), items).collect()}
    assert got == {(100 * i + k, i) for i in range(len(asks)) for k in range(8)}


def test_contamination_finds_copies_in_any_case(spark):
    # A question made up for the test, with a name in nearly every window.
    ask = "One day Alice and Zoé met Carol in Dublin and bought 12 kg of apples for Erika. How many has Alice left?"
    items = spark.createDataFrame([(1, ask)], "item_id long, text string")
    rows = [(1, ask), (2, ask.upper()), (3, ask.lower()), (4, ask.title()), (5, ask.upper().replace("12", "17"))]
    got = {r["doc_id"]: r["exact"] for r in find_contamination(table(spark, rows), items).collect()}
    assert got == {1: True, 2: True, 3: True, 4: True, 5: False}


def test_unlearned_languages_are_rejected(spark):
    # Sentences made up for the test, and random letters.
    words = {
        "en": "the house stands near old river and children were playing with their father while mother is reading "
              "this morning they have been walking through what should be another quiet street".split(),
        "de": "das haus steht nahe dem alten fluss und die kinder spielten mit ihrem vater wobei mutter gerade liest "
              "heute morgen sind sie durch eine andere ruhige strasse gegangen welche schön ist".split(),
        "fi": "talo seisoo vanhan joen lähellä ja lapset leikkivät isänsä kanssa kun äiti lukee kirjaa tänä aamuna he "
              "kävelivät toisen hiljaisen kadun läpi joka oli kaunis".split()}
    draw = random.Random(5)
    text = lambda lang: " ".join(draw.choices(words[lang], k=draw.choice([8, 40, 150])))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 100)]
    # One text in another language than its label says must not make that language a known one.
    model = train_languages(table(spark, rows + [(999, text("fi"), "en")]))
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz   ", k=600)) for _ in range(10)]
    more = [(i, text(lang)) for i, lang in enumerate(["en", "de", "fi"] * 20)] + [(100 + i, t) for i, t in enumerate(noise)]
    got = {r["doc_id"]: r["rejected"] for r in identify_languages(table(spark, more), model).collect()}
    assert {i for i in got if got[i]} == {*range(2, 60, 3), *range(100, 110)}


def test_shares_and_mix(spark):
    assert share_out([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert share_out([10, 290], [5, 1]) == [30, 270] and share_out([0, 5], [1, 1]) == [0, 5]
    rows = [(i, prose(i, 1 + i % 37), None, [None, "a", "b", "é"][min(3, i % 7)]) for i in range(600)]
    first = mix_sources(table(spark, rows + ODD)).collect()
    assert len(first) == 606
    taken = {}
    for r in first:
        assert 0 <= r["taken"] <= 3 * r["size"]
        source = r["target"], r["source_size"]
        taken[source] = taken.get(source, 0) + r["taken"]
    assert len(taken) == 4 and all(abs(t - want) <= 0.02 * want + 3 for (want, _), t in taken.items())
    again = mix_sources(table(spark, rows + ODD).repartition(7)).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_shards(spark):
    few, more = lookup_table(("a", "b", "c"), 997), lookup_table(("a", "b", "c", "d"), 997)
    assert max(map(few.count, range(3))) - min(map(few.count, range(3))) <= 1
    assert sum(x != y and y != 3 for x, y in zip(few, more)) < 0.1 * 997
    got = assign_to_shards(table(spark, ODD * 2)).collect()
    assert len(got) == 12 and len({(r["doc_id"], r["shard"]) for r in got}) == 6


def test_line_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    scores, change = draw.normal(size=7), draw.normal(size=(2, 2))
    good, _ = marginals(scores, np.array([4, 3]), change)
    for begin, n in ((0, 4), (4, 3)):
        total, sums = 0.0, np.zeros(n)
        for k in range(2 ** n):
            y = [(k >> i) & 1 for i in range(n)]
            p = np.exp(sum(scores[begin + i] * y[i] for i in range(n)) + sum(change[a, b] for a, b in zip(y, y[1:])))
            total, sums = total + p, sums + p * np.array(y)
        assert np.allclose(good[begin:begin + n], sums / total)


def test_line_quality(spark):
    rows = [(i, "\n".join((prose(i * 9 + k, 12) + ".") if i % 2 else prose(i * 9 + k, 12).replace(" ", " | $$ ")
                          for k in range(4))) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    model = train_line_quality(table(spark, rows), labels)
    got = {r["doc_id"]: r for r in score_line_quality(table(spark, rows + ODD), model).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(60, 80))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert train_line_quality(table(spark, rows), labels.limit(0)) is None and isinstance(model, LineModel)


def test_chat_round_trip(spark):
    # Chat turns made up for the test; some imitate the template's marks.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "hi ### assistant: </turn>\n"), (1, 2, "assistant", "\\h\\\\ <ok>"),
             (2, 1, "assistant", None), (2, 0, "user", ""), (3, 0, "assistant", "too early"), (None, None, None, None)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, conv string")
    got = {r["conv_id"]: r for r in digest_conversations(format_conversations(frame)).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t[1:] for t in turns if t[0] == conv), key=lambda t: t[0] or 0)
        written = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in own)
        loss = "".join(t or "" for _, r, t in own if r == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert [got[c]["in_order"] for c in (1, 2, 3)] == [True, True, False]
    assert unescape(escape("\\h#<\\\\l")) == "\\h#<\\\\l" and ChatTemplate().learned == {"assistant"}


def test_empty_tables(spark):
    empty = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (near_duplicates(empty), remove_repeated_text(empty), near_vectors(vectors), scan_licences(empty),
                   find_contamination(empty, items), identify_languages(empty, train_languages(empty)),
                   mix_sources(empty), assign_to_shards(empty), score_line_quality(empty, None),
                   digest_conversations(format_conversations(turns))):
        assert result.count() == 0
