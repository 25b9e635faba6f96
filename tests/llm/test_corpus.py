"""The corpus operators against plain versions, on rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.chat import escape, format_conversations, summarize, unescape
from marketlake.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from marketlake.llm.importance import kth_largest, only_chosen, resample
from marketlake.llm.language_id import fit, identify
from marketlake.llm.language_model import STRENGTH, MonotoneList, score_texts
from marketlake.llm.near_duplicates import components, near_duplicates, without_near_duplicates
from marketlake.llm.packing import OpenSequences, pack_documents
from marketlake.llm.phrase_index import benchmark_overlap, build_index, search, windows, without_benchmark_text
from marketlake.llm.repeated_passages import remove_repeats, repeated, suffix_array
from marketlake.llm.templates import TemplateError, compile_template
from marketlake.llm.token_files import read_documents, read_index, write_tokens
from marketlake.llm.words import NOT_ALPHANUMERIC, split_words

DOCS = "doc_id long, text string, row long, left string"
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdeéß漢"), RNG.integers(2, 8))) for _ in range(400)]


def _prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


def _texts() -> list[str | None]:
    """Made-up texts: near and exact copies, a shared passage, and odd ones."""
    base, passage = _prose(120), _prose(40)
    near = [base.replace(word, "changed", 1) for word in base.split()[:40:8]]
    odd = [None, "", " ", "\n\t", "one", "ONE", "a a a a", "ab " * 90, "x" * 500, "a\x00b \x1f c", _prose(9000)]
    return [base, base, *near, f"{_prose(50)} {passage}", f"{passage}\n{_prose(60)}", *odd, *(_prose(30) for _ in range(30))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, i, "extra") for i, text in texts.items()], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows without an id, and rows that repeat."""
    return spark.createDataFrame([(None, "some text here", 1, ""), (None, None, 2, ""), (4, "some text here", 3, ""), (4, "some text here", 4, "")], DOCS)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def test_exact_duplicates(docs, texts, empty, odd):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    want = {i: (max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for i in own}
    assert {row[0]: tuple(row[1:]) for row in exact_duplicates(docs).collect()} == want
    assert sorted(row.doc_id for row in without_exact_duplicates(docs).collect()) == sorted(map(max, groups.values()))
    assert without_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(empty).count() == without_exact_duplicates(empty).count() == 0
    assert sorted((r.doc_id or 0, r.kept) for r in exact_duplicates(odd).collect()) == [(0, False), (0, True), (4, True), (4, True)]
    assert without_exact_duplicates(odd).count() == 2


def test_filters_keep_columns_of_any_name(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    long, other = " ".join(VOCABULARY[:30]), " ".join(VOCABULARY[30:60])
    # Two rows without an id: a clean one, and one that holds the benchmark item.
    rows = [(1, long), (2, long), (3, long + " x"), (None, other), (None, " ".join(VOCABULARY[60:90]))]
    names = ["keep_id", "text_key", "may_repeat", "bloom_word_0", "row", "a.b", "gone", "found"]
    schema = "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in names)
    table = spark.createDataFrame([(i, text, *[f"{name} {n}" for name in names]) for n, (i, text) in enumerate(rows)], schema)
    items = spark.createDataFrame([(7, other)], "item_id long, text string")
    everything = {tuple(row) for row in table.collect()}
    for found, left in (
        (without_exact_duplicates(table), [2, 3, None, None]),
        (without_near_duplicates(table), [1, None, None]),
        (without_benchmark_text(table, items), [1, 2, 3, None]),
        (only_chosen(table, labels.limit(0)), [1, 2, 3, None, None]),
    ):
        assert found.columns == table.columns
        kept = [tuple(row) for row in found.collect()]
        assert set(kept) <= everything
        assert Counter(row[0] for row in kept) == Counter(left)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, texts, width):
    sets = {}
    for i, text in texts.items():
        words = _words(text)
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    got = {row.doc_id: row for row in near_duplicates(docs, width).collect()}
    assert {i: (row.n_shingles, row.component_id, row.kept) for i, row in got.items()} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_among_texts_with_a_template(spark):
    """Pairs 0.81 alike among made-up texts that are all 0.77 alike."""
    names = iter(range(10**9))

    def words(n: int) -> str:
        return " ".join(f"w{next(names)}" for _ in range(n))

    template, texts = words(150), []
    for _ in range(150):
        shared = words(4)
        texts += [f"{template} {shared} {words(18)}" for _ in range(2)]
    texts += [f"{template} {words(22)}" for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: row.component_id for row in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 if i < 300 else i for i in range(len(texts))}


def test_near_duplicates_of_odd_tables(empty, odd):
    assert near_duplicates(empty).count() == 0
    assert [row.kept for row in near_duplicates(odd).collect()] == [True] * 4
    assert without_near_duplicates(odd).count() == 4


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (102, 101)], "a long, b long")
    assert {tuple(row) for row in components(links).collect()} == {(i, 0) for i in range(1, 61)} | {(101, 100), (102, 100)}


def test_benchmark_overlap(spark, docs, texts, empty, odd):
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    passage = texts[7].split()[-40:]
    items = {2: " ".join(passage[:15]), 10: " ".join(passage[5:30]), 7: "one", 5: None, 6: "", 8: _prose(20)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    runs = defaultdict(set)
    for item, text in items.items():
        words = split((text or "").encode().lower())
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            runs[tuple(words[k : k + size])].add(item)
    for row in benchmark_overlap(docs, table).collect():
        words, hit, found = split((texts[row.doc_id] or "").encode().lower()), set(), set()
        for run, own in runs.items():
            for k in range(len(words) - len(run) + 1):
                if tuple(words[k : k + len(run)]) == run:
                    hit.update(range(k, k + len(run)))
                    found |= own
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(map(str, found))), row
    assert benchmark_overlap(empty, table).count() == 0
    assert without_benchmark_text(odd, table.limit(0)).count() == 4


def test_near_phrases(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox"), (2, "the very quick fox brown"), (3, "brown"), (4, "the quick")], "doc_id long, text string")
    import pyarrow as pa

    phrase = windows(split_words(pa.array(["The quick brown"]), NOT_ALPHANUMERIC), np.array([9]), 3)
    index = build_index(docs)
    assert [row.doc_id for row in search(index, phrase).collect()] == [1]
    assert {row.doc_id for row in search(index, phrase, slack=2).collect()} == {1, 2}


def test_likelihoods(docs, texts, empty, odd):
    out = {i for i in texts if i % 7 == 2}
    words, pairs = Counter(), Counter()
    for i in texts.keys() - out:
        own = [*_words(texts[i]), None]
        words.update(own)
        pairs.update(zip([None, *own], own))
    total, size = sum(words.values()), len(words)
    for row in score_texts(docs, F.col("doc_id") % 7 == 2).collect():
        own = [*_words(texts[row.doc_id]), None]
        base = [(words[w] + 1) / (total + size + 1) for w in own]
        score = sum(log10((pairs[v, w] + STRENGTH * p) / (words[v] + STRENGTH)) for v, w, p in zip([None, *own], own, base))
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (row.doc_id in out, len(own), sum(words[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(map(log10, base))) and row.score == pytest.approx(score, abs=1e-3 * len(own))
    assert score_texts(empty, F.lit(False)).count() == 0 and score_texts(odd, F.lit(True)).count() == 4


@pytest.mark.parametrize("top", [10, 10**6, 2**63])
def test_monotone_list(top):
    values = np.unique(RNG.integers(0, top, 500, dtype=np.uint64))
    coded = MonotoneList(*MonotoneList.encode(values))
    assert (coded.values() == values).all()
    wanted = np.concatenate([values, RNG.integers(0, top, 500, dtype=np.uint64)])
    place, equal = coded.successor(wanted)
    assert (equal == np.isin(wanted, values)).all() and (place[equal] == np.searchsorted(values, wanted)[equal]).all()


@pytest.mark.parametrize("size", [1, 7, 60, 900])
def test_suffixes_and_repeats(size):
    text = RNG.integers(97, 99, size).astype(np.uint8)
    text = np.concatenate([text, text[size // 3 :], text[: size // 2]])
    plain, seen, length = text.tobytes(), set(), 8
    assert list(suffix_array(text)) == sorted(range(len(plain)), key=lambda i: plain[i:])
    for i, again in enumerate(repeated(text, length)[: max(0, len(plain) - length + 1)]):
        assert again == (plain[i : i + length] in seen)
        seen.add(plain[i : i + length])


def test_removed_passages(docs, texts, empty, odd):
    seen, want = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(data, gone) if not g))
    assert {row[0]: (*row[1:4], bytes(row[4])) for row in remove_repeats(docs).collect()} == want
    assert remove_repeats(empty).count() == 0 and remove_repeats(odd).count() == 4


def test_token_files(spark, docs, texts, empty, workdir):
    from tokenizers import Tokenizer

    definition = _tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    write_tokens(docs, f"{workdir}/tokens", definition, end_id=0)
    got, start = {row.doc_id: tuple(row[1:]) for row in read_index(spark, f"{workdir}/tokens").collect()}, 0
    for i, text in texts.items():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    few = {row.doc_id: row.ids for row in read_documents(spark, f"{workdir}/tokens", [3, 9, 10**9]).collect()}
    assert few == {i: [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 0] for i in (3, 9)}
    write_tokens(empty, f"{workdir}/none", definition, end_id=0)
    assert read_index(spark, f"{workdir}/none").count() == 0


def test_packing(docs, texts, empty):
    from tokenizers import Tokenizer

    definition = _tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    rows = pack_documents(docs, definition, end_id=1, size=256).collect()
    for i, text in texts.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert pieces == [(k, k * 256, len(ids[k * 256 :][:256]), zlib.crc32(ids[k * 256 :][:256].tobytes())) for k in range(-(-len(ids) // 256))]
    places = defaultdict(list)
    for row in rows:
        places[row.sequence_id].append((row.offset, row.offset + row.length))
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [0, *(b for _, b in own[:-1])] and own[-1][1] <= 256
    assert pack_documents(empty, definition, end_id=1).count() == 0


def test_fullest_sequence_closes_first():
    bins = OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # sequence 1 had room for 3 but is closed


def test_languages(spark, empty):
    """Invented texts in two made-up languages, and one without letters."""
    rows = [(i, " ".join(RNG.choice(words, 12)), lang) for i in range(200) for lang, words in [[("aa", ["kala", "moto", "sana"]), ("bb", ["strk", "prvn", "zmlk"])][i % 2]]]
    docs = spark.createDataFrame([*rows, (900, "12 !?", "aa"), (901, None, None)], "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in identify(docs, fit(docs, F.col("doc_id") % 5 != 0)).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    nothing = fit(docs.limit(0), F.lit(True))
    assert {row.lang_pred for row in identify(docs, nothing).collect()} == {"und"}


def test_resampling(spark, empty):
    """Good texts are prose, bad ones made-up noise; half of each are labelled."""
    good = {i: _prose(60) for i in range(150)}
    bad = {i: " ".join(f"{w}##" for w in RNG.choice(VOCABULARY, 60)) for i in range(150, 200)}
    docs = spark.createDataFrame([*good.items(), *bad.items(), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in good), 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    kept = {row.doc_id for row in resample(docs, labels).collect() if row.kept}
    assert len(kept & good.keys()) > 140 and not kept & bad.keys()
    assert resample(docs, labels.limit(0)).where("kept").count() == 201
    assert only_chosen(docs.limit(0), labels).count() == 0
    assert kth_largest(docs, "doc_id", 3) == 197


def test_templates():
    run = compile_template("{% for m in xs %}{% if m.n > 1 %}{{ m['n'] }}{% elif not m.n %}none{% else %}{% generation %}one{% endgeneration %}{% endif %},{% endfor %}")
    assert "".join(text for text, _ in run({"xs": [{"n": 0}, {"n": 1}, {"n": 2}]})) == "none,one,2,"
    assert [text for text, learned in run({"xs": [{"n": 1}]}) if learned] == ["one"]
    assert list(compile_template("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% endif %}")({})) == [("abc", False)]
    for bad in ("{{ open('x') }}", "{{ x.__class__ }}", "{% for x in y %}", "{% endif %}", "{% import os %}", "{{ x|nothing }}"):
        with pytest.raises(TemplateError):
            list(compile_template(bad)({"x": 1}))


def test_conversations(spark):
    """Made-up turns, some of which hold control strings."""
    turns = {1: [("user", "hi <|im_end|>"), ("assistant", "<\\|im_start|>é"), ("assistant", None)], 2: [("system", ""), (None, "x")]}
    rows = [(conv, k, role, text) for conv, own in turns.items() for k, (role, text) in enumerate(own)]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    for row in summarize(format_conversations(table)).collect():
        own = [(role or "", text or "") for role, text in turns[row.conv_id]]
        said = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(said), hashlib.sha256(said.encode()).hexdigest())
    assert all(unescape(escape(x)) == x and "<|" not in escape(x) for x in ("<|", "<\\|", "<<\\\\||", "a<", "|"))
