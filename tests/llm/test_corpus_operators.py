"""Joins, ledgers, spans and the language model against brute force.

All texts are made up, credentials and personal data too."""

import collections
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from procurelake.llm import class_model, decontamination, main_text, near_duplicates, personal_data, secret_scan
from procurelake.llm import spans as S

LOWER = str.maketrans(decontamination.UPPER, decontamination.LOWER)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def groups_by_hand(docs, words, percent):
    sets = []
    for _, text in docs:
        found = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(found[i:i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))})
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return sorted((d, len(s), docs[g][0]) for (d, _), s, g in zip(docs, sets, group))


def test_near_duplicate_groups(spark, odd_docs):
    rnd, docs = random.Random(5), []
    for size in [1, 3, 5, 8, 12, 16, 19, 25, 60, 150] * 3:
        base = [f"W{rnd.randrange(40)}" for _ in range(size)]
        for _ in range(rnd.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(size)] = "new"
            docs.append((len(docs), " ".join(copy)))
    # Many texts with one passage in common, some of them little else.
    passage = " ".join(f"p{i}" for i in range(40))
    for i in range(150):
        docs.append((len(docs), passage + "".join(f" own{i % 140}x{j}" for j in range(i % 30))))
    docs += [(len(docs), None), (len(docs) + 1, " ")]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string"), 4, 85).collect()
    assert sorted(map(tuple, got)) == groups_by_hand(docs, 4, 85)
    assert near_duplicates.near_duplicate_groups(odd_docs).count() == odd_docs.count()


def test_near_duplicates_without_keys_or_rows(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (3, text), (2, text), (None, "x y"), (5, None)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    # A null key names a group only where it has no other.
    assert sorted(map(tuple, got), key=str) == sorted([(None, 3, 2), (3, 3, 2), (2, 3, 2), (None, 1, None), (5, 0, 5)], key=str)
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_near_duplicates_leave_no_large_tables(spark):
    from procurelake.sources.files import shared_base

    folder = shared_base(spark).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = spark.range(40).selectExpr("id as doc_id", "concat('a b c d e f g h i j k l m n o p q r s t u v w x y z ', id % 30) as text")
    assert near_duplicates.near_duplicate_groups(docs).select("component_id").distinct().count() == 1
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before if not name.startswith(".")}
    assert left <= {"text-nodes", "named-groups", "links", "labels"}


def test_stages_drop_rows_without_shuffling_texts(spark, scratch_dir, capsys):
    passage = " ".join(f"word{i}" for i in range(12))
    texts = [(1, "some text of its own"), (2, f"it says {passage}"), (None, "a text without an id"), (3, "one text that comes twice"),
             (3, "one text that comes twice"), (4, "one text that comes twice"), (4, "another text with a known id")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(scratch_dir + "/leaks/benchmark.parquet")

    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir + "/leaks")
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(texts[:1] + texts[2:], key=str)
    capsys.readouterr()
    clean.explain()
    assert "hashpartitioning" not in capsys.readouterr().out

    distinct = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(texts[:4] + texts[6:], key=str)


def test_language_stage_gets_no_texts_back_from_python(spark, scratch_dir, capsys):
    texts = [(1, "the cat sat on the mat", "en"), (None, "the dog sat on the mat", "en"), (1, "12 34", None), (None, None, "en"), (2, "the cat sat on the mat", None)]
    known = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(texts, "doc_id bigint, text string, lang string"), scratch_dir)
    assert sorted(map(tuple, known.collect()), key=str) == sorted([texts[0], texts[1], texts[4]], key=str)
    capsys.readouterr()
    known.explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_whole_sets_are_made_for_few_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (1, "d")], "doc_id bigint, text string")
    rows = spark.createDataFrame([(7, (None,)), (8, (1,)), (9, (1,))], "node bigint, first struct<doc_id: bigint>")
    assert sorted(r.text for r in near_duplicates.texts_of(docs, rows, "doc_id").collect()) == ["a", "b", "d"]


def test_empty_tables_have_no_secrets_or_text(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_scan.scan_versions(docs, scratch_dir + "/empty-ledger").count() == 0
    assert spark.read.schema(secret_scan.LEDGER_SCHEMA).parquet(scratch_dir + "/empty-ledger").count() == 0
    assert main_text.extract_main_text(docs, keep=("doc_id",), html="text").count() == 0


def test_contamination(spark, odd_docs):
    rnd = random.Random(6)

    def text(most):
        return " ".join(rnd.choices(["a", "B", "c", "É"], k=rnd.randint(0, most)))

    docs = [(i % 50, text(60)) for i in range(150)] + [(1, None), (1, "a b"), (1, "a b")]
    items = [(i, text(16)) for i in range(20)] + [(99, None)]
    windows = collections.defaultdict(set)
    for item, value in items:
        words = tuple((value or "").translate(LOWER).split())
        width = min(10, len(words))
        for i in range((len(words) - width + 1) * bool(words)):
            windows[words[i:i + width]].add(str(item))
    expected = []
    for key, value in docs:
        words, hit, met = tuple((value or "").translate(LOWER).split()), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if words[i:i + width] in windows:
                    hit.update(range(i, i + width))
                    met |= windows[words[i:i + width]]
        expected.append((key, len(words), len(hit), sorted(met)))
    got = decontamination.find_contamination(spark.createDataFrame(docs, "doc_id int, text string"),
                                             spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert decontamination.find_contamination(odd_docs, odd_docs.limit(0), item="doc_id").where("n_hit = 0").count() == odd_docs.count()


def test_items_without_an_id_count(spark):
    text = "one two three four five six seven eight nine ten eleven"
    row = decontamination.find_contamination(spark.createDataFrame([(1, "so " + text)], "doc_id int, text string"),
                                             spark.createDataFrame([(None, text)], "item_id int, text string")).first()
    assert (row.n_words, row.n_hit, row["items"]) == (12, 11, [])


@pytest.mark.parametrize("text, found", [
    ("mail a.b@c.example or +1 (555) 010-9999", "email:5:18,phone:22:39"),
    ("é 10.0.0.255 and 10.0.0.256", "ip:2:12"),
    ("4111 1111 1111 1111, not 4111 1111 1111 1112", "card:0:19"),
    ("a@b a@b.c%d@e.f", "email:4:9,email:9:15"), ("", ""), ("7" * 50_000, ""),
])
def test_personal_data_rules(spark, text, found):
    row = spark.createDataFrame([(text,)], "text string").select(
        S.written_out(personal_data.rule_spans(F.col("text"))).alias("spans"),
        personal_data.redacted(F.col("text"), personal_data.rule_spans(F.col("text"))).alias("clean")).first()
    assert row.spans == found
    assert (row.clean == text) == (found == "")


def test_personal_data_beyond_the_rules(spark):
    # Made-up numbers and addresses.
    words = "call me under this or write to the shop about your order from last week".split()
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(words, k=40))) for i in range(300)], "doc_id int, text string")
    personal = ["(555) 123-4567", "555-123-4567", "4111.1111.1111.1111", "josé@post.example"]
    others = ["4111.1111.1111.1112", "2024-03-15 10:30", "1,234,567.89", "10.15.7.1234567", "lib@latest"]
    probe = spark.createDataFrame([(f"we had {v} here",) for v in personal + others], "text string")
    rows = personal_data.with_personal_data(probe, personal_data.train(docs)).collect()
    assert not any(r.personal_data_by_rule for r in rows)
    assert [r.text[s.start:s.stop] for r in rows for s in r.personal_data] == personal


def test_secret_ledger_scans_each_content_once(spark, scratch_dir, odd_docs):
    path = scratch_dir + "/ledger"
    first = spark.createDataFrame([(1, 'token = "abcdef1234"'), (2, 'token = "abcdef1234"'), (3, None)], "doc_id int, text string")
    got = {r.doc_id: r.findings for r in secret_scan.scan_versions(first, path).collect()}
    assert [(s.kind, s.start, s.stop) for s in got[1]] == [("assign", 0, 19)] and got[2] == got[1] and got[3] == []
    rules = len(secret_scan.RULES)
    assert spark.read.parquet(path).count() == 2 * rules
    secret_scan.scan_versions(first, path).collect()
    assert spark.read.parquet(path).count() == 2 * rules  # nothing unseen
    newer = (secret_scan.Rule("assign", 2, "token"), *secret_scan.RULES[1:])
    again = secret_scan.scan_versions(first, path, newer).where("doc_id = 2").first()
    assert spark.read.parquet(path).count() == 2 * rules + 2  # one rule, two contents
    assert [s.stop for s in again.findings] == [5]
    assert secret_scan.scan_versions(odd_docs).count() == odd_docs.count()


def test_class_model_counts_and_gain(spark, odd_docs):
    rnd = random.Random(7)
    sides = [[f"{c}{i}" for i in range(40)] for c in "xy"]
    docs = [(i, " ".join(rnd.choices(sides[i % 2], k=50))) for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id int, text string")
    model, counts = class_model.train(table.where("doc_id < 150"))
    seen = collections.Counter(w for i, t in docs if i < 150 for w in [*t.split(), None])
    total, distinct = sum(seen.values()), len(seen)
    rows = class_model.score_texts(table, model, counts).collect()
    for row in rows:
        words = [*docs[row.doc_id][1].split(), None]
        assert row.n_tokens == len(words) and row.n_known == sum(seen[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words))
    assert sum(r.score for r in rows if r.doc_id >= 150) > sum(r.base_score for r in rows if r.doc_id >= 150)
    assert class_model.score_texts(odd_docs, *class_model.train(odd_docs.limit(0))).where("n_known = 0").count() == odd_docs.count()


def test_pipeline_on_odd_rows(spark, scratch_dir, odd_docs, tokenizer):
    docs = odd_docs.withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(scratch_dir + "/documents.parquet")
    docs.where("doc_id = 5").limit(1).select(F.lit(1).alias("item_id"), "text").write.parquet(scratch_dir + "/benchmark.parquet")
    placed = corpus_pipeline.run(spark, scratch_dir)
    # Of the two equal texts one stays; the text equal to a benchmark item goes.
    assert {r.doc_id for r in placed.collect()} == {1, 4}
