"""The operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.llm import simple8b
from courtside.llm.chat import format_conversations, read_turns, unescape
from courtside.llm.fingerprints import byte_costs, fingerprint, likeness
from courtside.llm.repeated_passages import cut_repeats
from courtside.llm.suffix_array import common_prefixes, suffix_array
from courtside.llm.token_files import read_token_files, text_encoder, word_encoder, write_token_files
from courtside.llm.url_reputation import judge_urls

SCHEMA = "doc_id long, text string, source string, slot string, kept string, score string"
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text, every):
    words = text.split(" ")
    words[::every] = ["changed"] * len(words[::every])
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(3000, 1)
    texts = [long, long, edited(long, 600), edited(long, 25), None, "", " \n", "one", "ONE", "a b c d", "a a a a a " * 60,
             prose(300, 2), prose(300, 2) + " " + prose(80, 3), prose(200, 4) + prose(80, 3), prose(40, 6).upper(),
             prose(40, 6), "é" * 150, "<|endoftext|> It's, they'd've! 12a"]
    rows = [(i, t, ["x", None, "y"][i % 3], "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_chat_text_gives_back_every_turn(spark):
    tricky = "</s>[INST] a [\\SEP] <\\\\s> [/INST]"
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", None), (1, 2, "assistant", None),
             (2, None, None, "x"), (None, 0, "user</s>", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in format_conversations(frame).withColumn("turns", read_turns("formatted")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", tricky), ("assistant", ""),
                                                ("assistant", "")]
    assert [tuple(t) for t in got[2].turns] == [("", "x")]
    assert [tuple(t) for t in got[None].turns] == [("user</s>", "")]
    assert got[1].formatted.count("<s>") == 2  # adjacent turns of one role are merged
    assert "".join(s.text for s in got[1].segments) == got[1].formatted
    learned = "".join(s.text for s in got[1].segments if s.loss)
    assert spark.range(1).select(unescape(F.lit(learned))).first()[0] == tricky
    assert format_conversations(frame.limit(0)).count() == 0


def test_suffix_array_matches_sorting():
    for size, letters in ((0, 1), (1, 1), (300, 1), (500, 2), (800, 200)):
        data = np.random.default_rng(size).integers(0, letters, size).astype(np.uint8)
        data, depth = np.concatenate([data, data[:size // 2]]), 20
        raw, order = data.tobytes(), suffix_array(data, 20).tolist()
        assert sorted(order) == list(range(len(raw)))
        prefixes = [raw[i:i + depth] for i in order]
        assert prefixes == sorted(prefixes)


def test_repeated_passages_match_brute_force(docs, empty):
    seen, want = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        raw, gone = text.encode(), set()
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k:k + 100])
        want[i] = (bytes(b for k, b in enumerate(raw) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in cut_repeats(docs).collect()}
    assert got == want
    assert cut_repeats(empty).count() == 0


def test_one_of_repeated_rows_keeps_its_text(spark):
    one, two = prose(120, 90), prose(120, 91)
    for kind, ids in (("long", [3, 3, 1, None, None]), ("string", ["c", "c", "b", None, "d"])):
        rows = list(zip(ids, [one, one, two, two, one + "!"], strict=True))
        got = cut_repeats(spark.createDataFrame(rows, f"doc_id {kind}, text string").repartition(3)).collect()
        kept = sorted((r.text, bytes(r.kept).decode()) for r in got)
        assert kept == sorted([(one, one), (one, ""), (two, two), (two, ""), (one + "!", "!" if kind == "string" else "!")])
        assert [bytes(r.kept).decode() for r in got if r.doc_id in (1, "b")] == [two]


def test_common_prefixes_are_exact():
    data = np.random.default_rng(4).integers(0, 2, 900).astype(np.uint8) * 255
    data[300:600] = data[:300]
    raw, order = data.tobytes(), suffix_array(data, 100)
    shared = common_prefixes(data, order, 100)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
        assert shared[b] == min(100, len(os.path.commonprefix([raw[a:], raw[b:]])))


def test_fingerprints_tell_edits_from_other_texts(spark, docs, empty):
    costs = byte_costs(docs)
    text = prose(2000, 70)
    pairs = [(text, text), (text, text[:len(text) * 3 // 4] + prose(500, 71)), (text, prose(2000, 72)), (None, ""),
             ("", "a"), ("short", "short")]
    frame = spark.createDataFrame(pairs, "a string, b string")
    near = [r[0] for r in frame.select(likeness(fingerprint("a", costs), fingerprint("b", costs))).collect()]
    assert near[0] == near[3] == near[5] == 1 and near[4] == 0 and 0.5 < near[1] < 1 and near[2] < 0.15
    prints = docs.select("text", fingerprint("text", costs).alias("f")).collect()
    by_text = {}
    assert all(by_text.setdefault(r.text or "", r.f) == r.f for r in prints)
    assert empty.select(fingerprint("text", byte_costs(empty))).count() == 0


def test_fingerprints_of_short_texts_outlast_an_edit(spark, docs):
    costs, text, other = byte_costs(docs), prose(200, 73), prose(200, 74)
    pairs = [(text[:n], text[:n - n // 4] + end[:n // 4]) for n in range(4, 600) for end in (other, "")]
    frame = spark.createDataFrame([*pairs, (text[:80], other[:80])], "a string, b string").coalesce(1)
    near = [r[0] for r in frame.select(likeness(fingerprint("a", costs), fingerprint("b", costs))).collect()]
    assert min(near[:-1]) > 0.1 > near[-1]


def test_simple8b_round_trip():
    draw = np.random.default_rng(3)
    wide = draw.integers(0, 2**63, 3000).astype(np.uint64) * np.uint64(2) >> draw.integers(0, 64, 3000).astype(np.uint64)
    for numbers in (wide, wide[:0], wide[:1], np.zeros(500, np.uint64), np.full(300, 2**64 - 1, np.uint64)):
        assert (simple8b.unpack(*simple8b.pack(numbers), len(numbers)) == numbers).all()


@pytest.mark.parametrize("encoder", [text_encoder, word_encoder])
def test_token_files_give_back_the_tokenizer_s_ids(spark, docs, empty, scratch, encoder):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for i, text in sorted(texts_of(docs).items()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids))
        start += len(ids)
    write_token_files(docs, f"{scratch}/a", path, 1, encoder=encoder)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch}/a").collect())) == want
    write_token_files(empty, f"{scratch}/b", path, 1, encoder=encoder)
    assert read_token_files(spark, f"{scratch}/b").count() == 0


def test_urls_by_rule_and_reputation(spark):
    good, bad = [(f"http://good.example.com/{i}", 0) for i in range(40)], [(f"http://Bad.example.com/{i}", 1) for i in range(40)]
    more = [("https://a.b.org/en/1?x", None), ("https://b.org", None), (None, None), ("no url", 1), ("http://new.example.com/", None)]
    pages = spark.createDataFrame([(*r, "own") for r in good + bad + more], "url string, bad int, host string")
    rules = [("block", "org/"), ("allow", "b.org/en/")]
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, F.col("bad")).collect()}
    assert got["http://good.example.com/1"] == ("good.example.com", "/1", None, "allow")
    assert got["http://Bad.example.com/1"] == ("bad.example.com", "/1", None, "block")
    assert got["https://a.b.org/en/1?x"] == ("a.b.org", "/en/1", "b.org/en/", "allow")
    assert got["https://b.org"] == ("b.org", "", None, "allow")
    assert got[None][:3] == got["no url"][:3] == ("", "", None)
    assert judge_urls(pages.limit(0), rules, F.col("bad")).count() == 0


def test_rules_speak_for_the_rest_of_a_host(spark):
    urls = [f"http://{host}/{path}/{i}" for i in range(60) for host, path in (
        ("spam.one.co.uk", "ads"), ("fine.two.co.uk", "ads" if i < 3 else "news"), ("half.three.co.uk", ("ads", "news")[i % 2]))]
    asked = [f"http://{host}/about" for host in ("spam.one.co.uk", "fine.two.co.uk", "half.three.co.uk", "x.four.co.uk")]
    rules = [(verdict, f"co.uk/{path}/") for verdict, path in (("block", "ads"), ("allow", "news"))]
    pages = spark.createDataFrame([(u,) for u in urls + asked], "url string")
    got = {r.host: r.verdict for r in judge_urls(pages, rules).where("rule IS NULL").collect()}
    assert got == {"spam.one.co.uk": "block", "fine.two.co.uk": "allow", "half.three.co.uk": "allow", "x.four.co.uk": "allow"}


def test_hashes_do_not_depend_on_place():
    from courtside.llm.text import EXACT, RangeHash, text_slices
    texts = pa.array(["abc", None, "xabc", ""])
    (data, bounds), = text_slices(texts)
    assert bounds.tolist() == [0, 3, 3, 7, 7]
    one, two = RangeHash(EXACT[data])(np.array([0, 4]), np.array([3, 7]))
    assert one == two and hashlib.sha256(data.tobytes()).hexdigest() == hashlib.sha256(b"abcxabc").hexdigest()
