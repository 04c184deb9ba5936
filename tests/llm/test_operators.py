"""Each operator against a plain version of itself, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import time
import unicodedata

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from dimkeeper.llm import bpe, decontaminate, html, labelled, lines, pii, quality, secrets, simhash, toxicity, vectors
from dimkeeper.llm.filters import BitTable
from dimkeeper.llm.graph import components

DOCS = "doc_id long, text string, spans string, score string"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark, texts):
    """Rows with columns that clash with the operators' own, one of them with a null id."""
    rows = [(i, text, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None)], DOCS)


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(3)
    return ["".join(rng.choice(["ta", "lo", "mi", "ren", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]


# Personal data in these texts is made up for the test.
def test_personal_data(spark):
    texts = [
        "write to a.b@mail.example.com_c@d.example or call +1 (555) 010-9999, host 10.0.0.1 not 10.0.0.999",
        "card 4111 1111 1111 1111 but not 4111 1111 1111 1112; iban DE89 3704 0044 0532 0130 00",
        "é" * 50_000 + "\U0001F600x@y.zz", "9" * 100_000, "", None, "social security 123-45-6789, part 123-45-6789",
    ]
    found = {r.doc_id: [(s.kind, s.text, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert [k for k, *_ in found[0]] == ["email", "email", "phone", "ip"]
    assert [(k, t) for k, t, *_ in found[1]] == [("card", "4111 1111 1111 1111"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert found[2] == [("email", "x@y.zz", 50_001, 50_007)]
    assert found[3] == found[4] == found[5] == found[None] == []
    assert found[6][0][:2] == ("ssn", "123-45-6789")
    for i, spans in found.items():
        assert all(texts[i][a:b] == t for _, t, a, b in spans)
    assert pii.find_personal_data(documents(spark, []).where("false")).count() == 0


def test_tokens_take_one_python_worker_at_a_time(spark):
    docs = spark.createDataFrame([(1, "en", "web", "one two"), (2, "en", "web", None)], "doc_id long, lang string, source string, text string")
    tokens = corpus_pipeline.to_tokens(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: (r.n_tokens > 0, r.decodes) for r in tokens.collect()} == {1: (True, True), 2: (False, True)}


def test_tokens_equal_tiktoken(spark):
    ranks, rng = bpe.read_ranks(os.environ["TOKENIZER_DIR"]), random.Random(1)
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(rng.choice(" \n\t'sdrevlmt1²a!é中\U0001F600") for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += ["", None, "'s", "a  \n", "<|endoftext|>", "ab" * 5_000, " " * 5_000 + "x", "\x1c\x1d a\x85b"]
    rows = bpe.decode(bpe.encode(documents(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = "" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_letters_and_numbers_of_newer_unicode_editions(spark):
    ranks = bpe.read_ranks(os.environ["TOKENIZER_DIR"])
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    codes = [c for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn" or c in (0x1C89, 0xA7CB)]
    texts = ["".join(f"a{chr(c)}'s 1{chr(c)}2" for c in codes[i : i + 500]) for i in range(0, 40_000, 500)]
    texts += ["".join(f"a{chr(c)}'s" for c in range(i, i + 512) if not 0xD800 <= c < 0xE000) for i in range(0, 0x20000, 512)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode(table, ranks).select("doc_id", "ids").collect():
        assert row.ids == own.encode_ordinary(texts[row.doc_id])


def test_simhash_groups(spark, vocabulary):
    rng = random.Random(5)
    long = [prose(rng, vocabulary, 400) for _ in range(12)]
    texts = long + [t + " end" for t in long] + long[:3] + ["", None, "one", "one two", "ONE  two\n"] + ["same words"] * 30
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {}
    for row in rows:
        words = ("" if row.doc_id is None else texts[row.doc_id] or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint % (1 << 64) == expected
        prints[row.doc_id] = expected
    group = {i: i for i in range(len(texts))}
    for _ in group:
        for i in group:
            group[i] = min(group[j] for j in group if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (None, 3), (90, 95), (95, 90)], "a long, b long")
    found = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90}
    assert components(links.where("a = 7 and b = 7"), "a", "b").count() == 0


def test_contamination_equals_every_window(spark, vocabulary):
    rng = random.Random(9)
    items = [(i, prose(rng, vocabulary, n)) for i, n in enumerate([30, 12, 10, 4, 25])] + [(5, ""), (6, None), (7, "the The the")]
    texts = [prose(rng, vocabulary, 60) for _ in range(20)] + ["", None, "THE-the,the"]
    texts += [f"x {prose(rng, vocabulary, 5)} {items[k][1].upper()}, {items[0][1][20:120]} y" for k in range(5)] * 2
    rows = decontaminate.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for row in rows:
        words, hit, held = split(None if row.doc_id is None else texts[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            for k in range(max(1, len(own) - 9)) if own else ():
                window = own[k : k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        held.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(held))
    assert len(rows) == len(texts) + 1


def test_repeated_lines(spark, vocabulary):
    rng = random.Random(2)
    line = [prose(rng, vocabulary, 8) for _ in range(6)]
    changed = line[0].split()
    changed[3] = "other"
    texts = [
        f"{line[0]}\n{line[1]}\n\nshort", f"{line[1]}\n{line[2]}\nshort", " ".join(changed), f"{line[2]} more\n{line[3]}",
        "ha ha ha ha ha ha", "ha ha ha ha ha", "", None, "\n\n", f"  {line[3]}  ",
    ]
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {
        0: texts[0], 1: f"{line[2]}\nshort", 2: "", 3: line[3], 4: texts[4], 5: "", 6: "", 7: None, 8: "\n\n", 9: "", None: None
    }


def test_long_lines_differ_by_more_words(spark, vocabulary):
    rng = random.Random(12)
    base, texts = [prose(rng, vocabulary, n).split() for n in (24, 25, 40, 60, 60, 120, 300)], []
    for words in base:
        texts.append(" ".join(words))
        for edits in (1, 2, 3, 5, 6, 11, 12, 29, 30):
            own = list(words)
            for at in sorted(rng.sample(range(len(words)), min(edits, len(words))), reverse=True):
                own[at : at + rng.randrange(2)] = [f"new{len(texts)}"] * rng.randrange(2)
            texts.append(" ".join(own))
    texts.append(f"{' '.join(base[3][:30])} {prose(rng, vocabulary, 30)}")

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    split = [t.split() for t in texts]
    near = lambda a, b: distance(a, b) <= max(1, (max(len(a), len(b)) - 5) // 10)
    expected = {i: int(any(near(a, b) for b in split[:i])) for i, a in enumerate(split)}
    assert len(texts) > sum(expected.values()) > 30
    found = {r.doc_id: r.dropped_lines for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {**expected, None: 0}


def test_only_lines_with_enough_in_common_are_compared(vocabulary):
    """A passage common to otherwise different long lines doesn't make them candidates."""
    rng = random.Random(5)
    passage, near = prose(rng, vocabulary, 12), prose(rng, vocabulary, 60).split()
    texts = [f"{passage} {' '.join(f'own{i}x{k}' for k in range(200))}" for i in range(20)]
    texts += [" ".join(near), " ".join([*near[:30], "other", *near[31:]]), "one two three four five", "one two three four six"]
    found = lines._Lines(texts, lines.MIN_WORDS)
    seen, twice = set(), set()
    for i in range(len(texts)):
        one = lines._Lines(texts[i : i + 1], lines.MIN_WORDS)
        parts = {*one.grams()[2].tolist(), *one.halves(one.short()).ravel().tolist()}
        twice |= seen & parts
        seen |= parts
    packed = np.zeros(1 << 21, dtype=np.uint8)
    for part in twice:
        slot = part & ((1 << 24) - 1)
        packed[slot >> 3] |= 1 << (slot & 7)
    assert found.promising(BitTable(packed)).tolist() == [20, 21, 22, 23]


def test_a_common_passage_makes_no_pairs(spark, vocabulary, monkeypatch):
    """Lines that are alike only in a long passage aren't compared with each other."""
    rng, pairs, store = random.Random(6), [], lines.stored

    def counted(frame, name):
        found = store(frame, name)
        if name == "long-pairs":
            pairs.append(found.count())
        return found

    monkeypatch.setattr(lines, "stored", counted)
    passage = prose(rng, vocabulary, 42)
    texts = [f"{passage} {' '.join(f'own{i}x{k}' for k in range(14))}" for i in range(40)]
    texts.append(f"{texts[7]} more")
    found = {r.doc_id: r.dropped_lines for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {**dict.fromkeys(range(40), 0), 40: 1, None: 0}
    assert sum(pairs) == 1


def test_one_word_edits():
    for a, b, near in (("a b c", "a x c", 1), ("a b", "a b c", 1), ("b c", "a b c", 1), ("a b", "b a", 0), ("a", "a b c", 0), ("a b", "a b", 1)):
        assert lines.within_one_edit(a.split(), b.split()) == bool(near)
        assert lines.within_one_edit(b.split(), a.split()) == bool(near)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    every = np.vstack([base, base[:20] + rng.normal(size=(20, 16)) * 0.15, base[:5] * 3, base[:5]]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [0.0] * 15]
    frame = spark.createDataFrame(list(enumerate(every + odd)), "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in vectors.near_vectors(frame, recall=0.9999).collect()}
    unit = np.array(every) / np.linalg.norm(every, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [rows[i].n_links for i in range(len(every))] == (near.sum(axis=1) - 1).tolist()
    assert all((rows[i].n_links, rows[i].component_id) == (0, i) for i in range(len(every), len(every) + len(odd)))
    assert rows[len(every) - 1].component_id == 4


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>"
        "<article><h1>Head &amp;  line</h1><p>One<br>two <b>bold<p>Three\n four<script>x='</p>'</script><aside>Side</aside>"
        "<div class='comments'>Reader</div></article><div class=ad>Buy</div><footer>End</footer>"
    )
    assert html.main_text(page) == "Head & line\n\nOne two bold\n\nThree four"
    rows = [(i, f"http://a.example/{i}", f"<div class=xa>Same on all</div><div class=xb><p>Text number {i}</p></div>") for i in range(30)]
    rows += [(30, None, None), (31, "no url", ""), (None, "http://a.example", "plain &lt;text&gt;"), (32, "http://b.example", "<p>Same on all</p>")]
    found = {r.page_id: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text number {i}" for i in range(30)}, 30: "", 31: "", None: "plain <text>", 32: "Same on all"}


def test_names_keep_the_article():
    story = "<article><p>Story</p></article>"
    for name in ("has-sidebar", "elementor-widget-container", "widget", "x sidebar"):
        assert html.main_text(f'<div class="{name}">{story}</div>') == "Story"
    assert html.main_text(f"{story}<div class=comments><article>Reader</article></div>") == "Story"
    assert html.main_text(f"<div class=related><article>Teaser</article></div><main>{story}</main>") == "Story"
    assert html.main_text("<div>One <span class=ad>buy<div>now</div></span>two</div><div id=menu>Home</div>") == "One two"
    assert html.main_text(f"One <span class=ad>two{story}three</span> four").startswith("Story")


def test_main_text_within_forms_and_deep_pages():
    story = "<article><p>Story</article>"
    assert html.main_text(f"<form><input name=a><label>Find</label>{story}<button>Go</button></form>") == "Story"
    assert html.main_text(f"<form><label>Name</label></form>{story}<form>{story}</form>") == "Story"
    assert html.main_text("<p>Story<form><label>Name</label><select><option>A</select></form>") == "Story"
    depth = 20_000
    started = time.monotonic()
    assert html.main_text("<div>" * depth + "Story" + "</div></b>" * depth) == "Story"
    assert time.monotonic() - started < 10


def test_copies_leave_main_text(spark):
    page = lambda i: f"<div class=xa>Same on all</div><div class=xb><p>Text number {i}</p></div>"
    rows = [(i, "http://a.example", page(max(0, i - 84))) for i in range(100)]
    found = html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text number {max(0, i - 84)}" for i in range(100)}


# Insults and credentials below are made up for the test.
def test_toxicity_learns_gapped_words(vocabulary):
    rng = random.Random(8)
    insults = ["grubwit", "snorfle", "blotkin"]
    texts, labels = [], []
    for i in range(400):
        words = prose(rng, vocabulary, 60).split()
        if i % 4 == 0:
            words.insert(rng.randrange(60), rng.choice(insults))
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.train(texts[:300], labels[:300])
    assert ((model.scores(texts[300:]) >= 0.3) == np.array(labels[300:], dtype=bool)).mean() > 0.97
    calm = prose(rng, vocabulary, 20)
    gapped = model.scores([f"{calm} grub-wit {calm}", f"{calm} g r u b w i t {calm}", f"{calm} GRUBWIT!", calm, ""])
    assert gapped[:3].min() > gapped[3:].max()
    assert toxicity.train([], []).scores(["x", ""]).max() < 0.1


def test_quality_on_held_out_texts(vocabulary):
    rng = random.Random(8)
    texts = [prose(rng, vocabulary, 80) if i % 3 else (f"{rng.choice(vocabulary)} " * 40 if i % 2 else prose(rng, vocabulary, 30).upper()) for i in range(300)]
    labels = [int(i % 3 > 0) for i in range(300)]
    model = quality.train(texts[:200], labels[:200])
    assert ((model.scores(texts[200:]) >= 0.5) == np.array(labels[200:], dtype=bool)).mean() > 0.95
    assert ((model.scores(["", "x"]) >= 0) & (model.scores(["", "x"]) <= 1)).all()
    assert quality.train([], []).scores(["x"]).shape == (1,)


def test_secrets(spark, vocabulary):
    rng = random.Random(6)
    key = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    made = lambda i: [f'password={key(18, "0123456789abcdef")}', f'AKIA{key(16, "ABCDEFGH23456789")}', key(40, "0123456789abcdef")][i % 3]
    texts = [f"{prose(rng, vocabulary, 40)} {made(i) if i % 2 else ''} {prose(rng, vocabulary, 40)}" for i in range(200)]
    docs = documents(spark, [*texts, "", None, 'API_KEY": "short1"', "aPi_kEy: 'abcdefgh'"])
    tagger = secrets.learn_tagger(docs)
    rows = {r.doc_id: r.spans for r in secrets.find_secrets(docs, tagger).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end) for s in rows[i] if s.kind != secrets.TAGGED] == [(a, b) for a, _, b in secrets.pattern_spans(text)]
    assert sum(map(bool, tagger.spans(texts))) >= 95
    assert rows[200] == rows[201] == rows[202] == rows[None] == []
    assert rows[203][0].text == "aPi_kEy: 'abcdefgh"


def test_scores_keep_rows(spark):
    docs = documents(spark, ["a", None, ""])
    rows = labelled.score(docs, lambda texts: np.array([float(len(t)) for t in texts])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.score) for r in rows) == [(False, 0, 1.0), (False, 1, 0.0), (False, 2, 0.0), (True, 0, 0.0)]
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    assert labelled.sample(docs, labels, "toxic", F.lit(True))[0] == ["a", ""]


def test_scores_leave_null_texts_and_other_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "four", None), (None, "four", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _filled string")
    scored = labelled.score(docs, lambda texts: np.array([len(t) / 4 for t in texts]))
    assert sorted(map(repr, scored.collect())) == sorted(
        repr(Row(doc_id=i, text=t, _filled=f, score=len(t or "") / 4)) for i, t, f in rows
    )
    assert labelled.score(docs.limit(0), lambda texts: np.array([])).count() == 0
