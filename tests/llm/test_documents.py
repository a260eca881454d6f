"""Cleaning operators on small made-up documents, with odd rows, against plain statements of the result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from consigna.llm import host_rules, jaccard_join, line_dedup, personal_data, quality_model, toxicity, vector_search


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")


def test_repeated_lines_go_also_with_one_character_changed(spark):
    line = "a line that is long enough to count"
    docs = frame(spark, [None, f"{line}\nshort\nshort", f"new text of some length\n{line}", line.replace("long", "lonk"),
                         line + "!", line[1:], line.replace("long enough", "very long"), ""]).withColumn("places", F.lit(1))
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert rows[0].text is None and rows[1].text == f"{line}\nshort\nshort"
    assert rows[2].text == "new text of some length"
    assert [rows[i].text for i in (3, 4, 5)] == [""] * 3
    assert rows[6].n_removed == 0 and rows[7].text == "" and rows[6].places == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_repeated_lines_go_with_more_changes_the_longer_they_are(spark):
    # Random letters with random changes, made up for the test.
    rng = np.random.default_rng(5)
    lines = []
    for n in [20, 21, 24, 31, 33, 39, 40, 42, 63, 65, 80, 83, 120, 161] * 3:
        lines.append("".join(rng.choice(list("abcdeü "), n)))
        for changes in range(1, 7):
            line = list(lines[-changes])
            for _ in range(changes):
                at = int(rng.integers(len(line)))
                line[at:at + int(rng.integers(2))] = rng.choice(["", "x", "e"], 1)
            lines.append("".join(line))
    lines = [x for x in lines if len(x) >= 20]
    want = []
    for i, line in enumerate(lines):
        allowed = [2 + sum(min(len(line), len(x)) >= 20 * 2 ** d for d in range(1, 5)) for x in lines[:i]]
        want.append(any(abs(len(line) - len(x)) <= k and edit_distance(line, x) <= k for x, k in zip(lines, allowed)))
    got = {r.doc_id: r.n_removed for r in line_dedup.drop_repeated_lines(frame(spark, lines)).collect()}
    assert [bool(got[i]) for i in range(len(lines))] == want and 50 < sum(want) < len(want) - 50


def test_lines_with_other_letters_beside_a_shared_piece_are_told_apart(spark):
    a, b = F.lit("the same letters"), F.lit("letters the same")
    sides = spark.range(1).select(*[F.struct(F.length(x).alias("n"), line_dedup.letter_counts(x).alias("letters")).alias(name)
                                    for x, name in ((a, "before"), (b, "other_before"), (F.lit("quick"), "after"), (F.lit("jumpy"), "other_after"))])
    assert sides.select(line_dedup.sides_apart("before"), line_dedup.sides_apart("after")).first()[:] == (0, 2)


def test_moved_pieces_are_looked_for_at_few_places():
    for reach in range(40):
        places = line_dedup.marks(reach)
        assert {abs(a - b) for a in places for b in places} >= set(range(reach + 1)) and len(places) <= 2 * reach ** 0.5 + 2
    assert len(line_dedup.cuts(6)) == 15


def test_only_pieces_of_different_lines_form_groups(spark):
    keyed = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (2, 7), (3, 8), (-1, 8), (-1, 9)], "key long, id long")
    assert sorted(map(tuple, line_dedup.in_groups(keyed).collect())) == [(-1, 8), (-1, 9), (2, 5), (2, 6), (2, 7)]


def test_near_duplicates_form_groups(spark):
    words = [f"w{i}" for i in range(200)]
    near = [*words[:100], "other", *words[101:]]
    rows = jaccard_join.near_duplicate_groups(frame(spark, [
        " ".join(words), " ".join(near).upper(), " ".join(words), "", None, "", "two words", "Two  words", " ".join(words[:90])])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    assert {r.doc_id: r.n_shingles for r in rows}[0] == 196


def test_equal_rows_leave_one_document(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "other text"), (None, "other text")], "doc_id long, text string")
    assert sorted(r.text for r in jaccard_join.drop_near_duplicates(docs).collect()) == ["one text", "other text"]


def test_rules_measure_and_judge(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = {r.doc_id: r for r in host_rules.apply_host_rules(frame(spark, [good, good + " x", good + " y", None, "a b c d e " * 10])).collect()}
    assert rows[0].kept and not rows[3].kept and rows[4].n_repeat_words == 50 and rows[4].base_failed
    assert rows[3].n_words == 0 and rows[0].word_chars == len(good.replace(" ", ""))


def test_patterns_and_repeated_numbers():
    # Made-up addresses and numbers, for the test.
    text = "to a.b@mail.example.com, 10.0.0.1 and 999.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999"
    found = personal_data.find_patterns(text)
    assert [text[s:e] for k in personal_data.KINDS for s, e in found[k]] == [
        "a.b@mail.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert personal_data.redact(text, found).count("[") == 4
    model = personal_data.train([f"call +1555010{i:04} now or {i} then" for i in range(60)])
    (base, spans), = personal_data.find_all(["call +15550109999 now, again 5550109999"], model, sure=0.5)
    assert len(base["phone"]) == 1 and len(spans["phone"]) == 2


def test_bare_repeats_are_found_however_many_and_where_they_are_common():
    # Made-up numbers, for the test.
    model = personal_data.train([f"call +1555010{i:04} now or {i} then" + f", again 555010{i:04} or so" * 8 for i in range(60)])
    (_, spans), = personal_data.find_all(["call +15550109999 now" + ", again or later 5550109999 will do" * 100], model)
    assert len(spans["phone"]) == 101


def test_local_numbers_are_found_without_a_recognised_one():
    # Made-up numbers, for the test.
    model = personal_data.train([f"call +1 (555) 010-{i:04} now or take {i} of item a{i}f{i}" for i in range(200)])
    (base, spans), (_, clean) = personal_data.find_all(["call (555) 010-9999 now", "take 17 of item a9f17, commit 3f9ac01be77d 90b1c22d"], model)
    assert not any(base.values()) and spans["phone"] and not any(clean.values())


def test_personal_data_on_odd_rows(spark):
    docs = frame(spark, [None, "", "no data"])
    rows = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).orderBy("doc_id").collect()
    assert [(r.spans, r.redacted) for r in rows] == [("", None), ("", ""), ("", "no data")]


def test_unseen_misspellings_score_as_toxic(spark):
    # "grumblefrat" is an invented insult, for the test.
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["sun", "tree", "river", "stone", "cloud", "grass"], 30)) for _ in range(80)]
    bad = [f"{p} you grumblefrat {p}" for p in plain[:40]]
    model = toxicity.train(plain[40:] + bad, np.repeat([0, 1], 40), rounds=200)
    docs = frame(spark, ["sun tree river " * 300 + "grumblefratt", "sun tree river stone", "", None])
    score = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert score[0] > 0.5 > score[1] and score[2] == pytest.approx(score[3])


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.train(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85


def test_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-5, 6, (300, 8)).astype(float)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    got = vector_search.nearest(rows, F.col("vec_id") % 20 == 0, k=7, block_rows=64, query_rows=4).collect()
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(s), i) for i, s in enumerate(x @ x[q]) if i != q)[:7]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
