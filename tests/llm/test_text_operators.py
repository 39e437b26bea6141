"""Repetition, packing, main text, languages and toxicity on small made-up rows."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from procurelake.llm import arrays, language, main_text, packing, repetition, toxicity
from procurelake.llm.tokens import TokenEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_by_hand(text):
    words = WORD.findall(text)
    runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    seen, lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(inside)


def test_repetition_equals_a_plain_count():
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(["a", "é", "b#", " ", " ", "\n", "\x1c", "\xa0"]) for _ in range(rnd.randint(0, 120))) for _ in range(400)]
    for size in (1, 500, 1 << 20):
        found = [repetition.measure(part) for part in arrays.texts(pa.array(texts), chunk_bytes=size)]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        rows = list(zip(*(np.concatenate([f[n] for f in found]).tolist() for n in names)))
        assert rows == [repeated_by_hand(t) for t in texts]


def test_repetition_handles_odd_rows(odd_docs):
    rows = repetition.repetition_measures(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.base_failed and not r.kept for r in rows if r.n_words < 10)
    assert repetition.repetition_measures(odd_docs.limit(0)).count() == 0


def test_long_texts_may_use_common_words_again():
    rnd = random.Random(8)
    long = " ".join(rnd.choices([f"w{i}" for i in range(300)], k=60_000))
    found = [repetition.measure(part) for part in arrays.texts(pa.array([long, "buy it now " * 20_000]))]
    assert np.concatenate([f["kept"] for f in found]).tolist() == [True, False]


def test_reading_many_texts_takes_little_memory():
    column = pa.array(["some words of a text that is like many others " * 50] * 3000)
    tracemalloc.start()
    for part in arrays.texts(column, lower=True, chunk_bytes=arrays.SMALL_CHUNK_BYTES):
        part.words().grams(4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert column.nbytes > 6 << 20 and most < 24 << 20


def test_tokens_equal_the_tokenizer(tokenizer):
    rnd = random.Random(2)
    parts = ["'", "s", "re", "'ll", " ", "  ", "\n", "a", "é", "7", "½", "!", "\xa0", "　", "🙂", "\x85", "<|endoftext|>"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    encoder = TokenEncoder(tokenizer)
    got = []
    for part in arrays.texts(pa.array(texts), chunk_bytes=2000):
        ids, bounds = encoder.encode(part)
        got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert got == [encoder.whole(t).tolist() for t in texts]


def test_packed_sequences_round_trip(odd_docs, tokenizer):
    placed = packing.pack_documents(odd_docs, tokenizer, size=64, with_ids=True).collect()
    encoder = TokenEncoder(tokenizer)
    sequences = collections.defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    got = sorted(np.frombuffer(b"".join(r.ids for r in sorted(placed, key=lambda r: r.piece) if r.doc_id == key), "<u4").tolist()
                 for key in (2, 4))
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert got == sorted([*encoder.whole(texts[k]).tolist(), 2] for k in (2, 4))
    assert packing.pack_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_best_fit_wastes_little():
    counts = np.bincount(np.random.default_rng(3).integers(1, 101, 5000), minlength=101)
    plan = packing.best_fit(counts)
    assert plan[:, 2].max() < 1.02 * (counts * np.arange(101)).sum() / 100 + 2


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a &amp; b<br>c", "a & b c"),
    ("<nav>x</nav><article><h1>T</h1><p>One,  t<b>w</b>o.<p>Three<!-- no --></article><div class=comments>bad</div><footer>f</footer>",
     "T One, two. Three"),
    ("<body><div id='side-bar sidebar'><p>" + "junk, " * 50 + "</p></div><div><p>Real text, long enough.</p></div></body>",
     "Real text, long enough."),
    ("<div><script>var a='<p>no</p>'</script><p>yes</p>", "yes"),
    ("<main><h1>Title</h1><article><p>Lead<div>" + "<p>Long, long, long text." * 5 + "</div>See <a href=x>this</a> too.<ul><li><a href=y>More</a></ul>"
     "<section><p>Short.</section><p>End</article></main>", "Title Lead" + " Long, long, long text." * 5 + " See this too. Short. End"),
    ("<div class='post overflow-hidden has-sidebar' style='overflow:hidden'><p>Kept, all of it.</p></div><div hidden><p>no</p></div>"
     "<div class='comment-list'><p>no</p></div><div id=site-footer><p>no</p></div><div style='display: none'><p>no</p></div>", "Kept, all of it."),
    ("<article><p>Kept, all of it.</p><figure><img src=x><figcaption>Caption.</figcaption></figure><table><tr><td>7</table></article>",
     "Kept, all of it. Caption. 7"),
    *((f"<article><p>Kept, all of it.</p><div class='{name}'><p>no, not this</p></div></article>", "Kept, all of it.") for name in (
        "sidebar-right", "left-sidebar", "post-comments", "user-comments", "commentlist", "cookie-message", "ad-unit")),
    *((f"<article><p>Kept, all of it.</p><div class='{name}'><p>This too.</p></div></article>", "Kept, all of it. This too.") for name in (
        "with-sidebar-right", "sidebar-content", "address", "post-title")),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_language_mixture(spark, odd_docs):
    rows = [(i, t * 20, g) for i, (t, g) in enumerate([("the cat and the dog with this ", "en"), ("der hund und die katze mit dem ", "de")] * 10)]
    model = language.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    probe = [(1, "the dog and the cat"), (2, "die katze und der hund"), (3, None), (4, "12 !"), (5, rows[0][1] * 3 + rows[1][1] * 2)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(probe, "doc_id int, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert set(got[5].mixture) == {"en", "de"} and 0.5 < got[5].score < 0.7
    assert language.identify_languages(odd_docs, language.train(odd_docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxicity_on_held_out_texts(spark, odd_docs):
    rnd = random.Random(4)
    common = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(i, " ".join(rnd.choices(common, k=60) + ["vilewordx"] * (i % 10 == 0)), int(i % 10 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"), docs.where("doc_id < 600"))
    got = toxicity.toxicity_scores(docs.where("doc_id >= 600"), model).join(docs, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.97
    assert toxicity.toxicity_scores(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.toxicity_scores(odd_docs, toxicity.train(docs, docs.limit(0))).where("predicted = 1").count() == 0
