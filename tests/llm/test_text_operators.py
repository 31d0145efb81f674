"""The corpus operators against brute force and round trips, on rows made up for these tests."""

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from tidystar.llm import (
    bpe, decontaminate, jaccard_join, language, line_dedup, line_quality, quality_neighbours,
    secret_scan, token_files, toxicity,
)
from tidystar.llm.pieces import SPLIT_PATTERN, PieceEncoder

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "lo") for b in ("ran", "sti", "mel", "pod", "u")]


def sentence(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)) + "."


def rows():
    """Copies, near copies, nulls, empty and white texts, and columns with clashing names."""
    base = sentence(1, 200)
    texts = [base, base, base.replace("baran", "xx", 1), None, "", " \n\t ", "one two", "one two",
             sentence(2) + "\n" + sentence(3), sentence(4) + " " + sentence(3), sentence(5, 3000)]
    return [(i, x, "x", 0.5, "n") for i, x in enumerate(texts)] + [(None, base, "x", 0.5, "n")]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(rows(), "doc_id long, text string, lang string, score double, "
                                         "removed_lines string")


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_transducer_equals_reference_encoder():
    import tiktoken
    with open(ranks_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                  special_tokens={})
    transducer = bpe.Transducer(ranks)
    encoder = PieceEncoder(lambda words: [transducer.encode(w.encode()) for w in words])
    draw = random.Random(3)
    texts = ["", "  a   b \n c\n\n  d", "aaaaaaaaaaaaa", "don't we'll 's", "日本語 😀😀", "x\n y. \n"]
    texts += ["".join(draw.choice("abeinorst  \n'!é0— ") for _ in range(40)) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == reference.encode_ordinary(text), text


def test_streaming_decoder_holds_split_characters():
    decoder = bpe.StreamingDecoder({0: b"\xf0\x9f", 1: b"\x98\x80", 2: b"a"})
    assert [decoder.feed([0]), decoder.feed([1, 2]), decoder.finish()] == ["", "😀a", ""]


def test_bpe_round_trip(docs):
    got = bpe.decode(bpe.encode(docs, ranks_file()), ranks_file()).collect()
    assert len(got) == docs.count()
    assert all(r.decoded == (r.text or "") for r in got)
    at_once = bpe.round_trip(docs, ranks_file()).collect()
    assert sorted(map(tuple, at_once), key=repr) == sorted(map(tuple, got), key=repr)


def test_token_file_gives_any_token(tmp_path):
    draw = np.random.default_rng(1)
    parts = [draw.integers(0, 1 << int(k), 700) for k in (7, 8, 16, 20)] + [np.zeros(0, int)]
    path, local = str(tmp_path / "ids.bin"), pafs.LocalFileSystem()
    token_files.write_token_file(local, path, [5, None, 7, 8, 9], parts)
    file, flat = token_files.TokenFile(local, path), np.concatenate(parts)
    assert file.doc_ids == [5, None, 7, 8, 9] and file.starts.tolist() == [0, 700, 1400, 2100, 2800, 2800]
    for a in range(0, len(flat), 97):
        assert file.tokens(a, a + 1)[0] == flat[a]
        assert file.tokens(a, len(flat)).tolist() == flat[a:].tolist()


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for i, text, *_ in rows():
        words = (text or "").lower().split()
        if i is not None:
            sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.similar_documents(docs, 4, 85).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_groups_that_share_many_ngrams_are_paired_once(spark):
    prefixes = {1: range(16), 2: range(16), 3: [*range(100, 112), *range(12, 16)]}
    entries = spark.createDataFrame(
        [(gram, lead, 100, pos, list(prefix)[:jaccard_join.HEAD], lead, lead)
         for lead, prefix in prefixes.items() for pos, gram in enumerate(prefix)],
        "shingle long, lead long, n long, pos int, head array<long>, low long, high long")
    unknown = {f"parity{k}": F.lit(None).cast("long") for k in range(jaccard_join.PARITY_BITS // 64)}
    pairs = jaccard_join._group_pairs(entries.withColumns(unknown), 85).collect()
    # The third set shares its first n-gram with the others too late to reach 85 percent.
    assert [tuple(pair) for pair in pairs] == [(1, 2)]


def test_repeated_passage_leaves_the_later_document(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0].text == sentence(1, 200) and got[1].text == ""
    assert got[8].removed_lines == 0 and got[9].text.strip() == sentence(4)
    assert got[3].text is None and got[7].text == "one two"


def texts_left(spark, texts):
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.remove_repeated_lines(data).orderBy("doc_id").collect()]


def test_copy_of_short_lines_leaves(spark):
    menu = "\n".join(WORDS)
    assert texts_left(spark, [menu, menu]) == [menu, ""]


def test_passage_leaves_whatever_document_holds_it_whole(spark):
    a, b, c = sentence(11, 12), sentence(12, 12), sentence(13, 5)
    texts = [a, b, f"{a} {b}", f"{a} {b} {c}", f"{a} {b} {c}"]
    assert texts_left(spark, texts) == [a, b, f"{a} {b}", c, ""]


def test_passages_held_twice_or_in_another_order_leave(spark):
    a, b, c = sentence(21, 25), sentence(22, 25), sentence(23, 25)
    assert texts_left(spark, [f"{a} {b} {a}", a, f"{b} {a}", f"{c} {a} {c}\n\n{b} {a}"]) \
        == [f"{a} {b} {a}", "", "", f"{c} {c}\n\n"]
    parts = [sentence(k, 25) for k in range(30, 37)]
    later = [parts[5], parts[1], parts[2], parts[6], parts[4]]
    assert texts_left(spark, [" ".join(parts[:5]), " ".join(later)])[1] == f"{parts[5]} {parts[6]} "


def test_shortest_runs_cover_every_longer_run():
    draw = random.Random(4)
    words = np.array([draw.choice([1, 2, 5, 9, 15, 30]) for _ in range(60)])
    runs = list(zip(*map(np.ndarray.tolist, line_dedup.shortest_runs(words))))
    assert len(set(runs)) == len(runs)
    for a in range(60):
        for b in range(a + 1, 61):
            covered = {i for x, y in runs if a <= x and y <= b for i in range(x, y)}
            assert covered == (set(range(a, b)) if words[a:b].sum() >= 20 else set())


def test_contained_items(spark, docs):
    long = sentence(5, 3000).split()
    items = [(1, " ".join(long[900:930]).upper()), (2, sentence(77, 30)), (3, "one two"), (None, "x"), (5, None)]
    found = decontaminate.contained_items(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(10, 1, 1.0)]


def test_secrets_equal_python_expressions(spark):
    # Invented credentials.
    texts = ['é password = "abcdef12" x', "secret=token:abcdefgh", "AKIA" + "A1" * 9 + " api_key:zz",
             "0123456789abcdef01234567 Token: 0123456789abcdef01234567", None, ""]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.secrets for r in secret_scan.find_secrets(data, secret_scan.BASE_RULES).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), rule.kind) for k, rule in enumerate(secret_scan.BASE_RULES)
                 for m in re.finditer(rule.pattern, text or "")
                 if len(m[rule.group]) >= rule.min_length]
        assert [tuple(x) for x in got[i]] == sorted(spans)


def test_line_measures(spark):
    repeated = " ".join(WORDS[:10]) + "\n"
    texts = [repeated * 3 + sentence(6), sentence(7), None, "a | b | c | d | e\n" * 2, ""]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_quality.clean_lines(data).collect()}
    assert (got[0].n_words, got[0].n_dup_lines, got[0].n_repeat_words) == (90, 2, 30)
    assert got[1].kept and not got[2].kept and got[3].n_failed_lines == 2 and got[4].n_words == 0


@pytest.mark.parametrize("length", [20, 3000])
def test_code_lengths_use_the_longest_known_context(spark, length):
    draw = random.Random(length)
    known = "".join(draw.choices("abcdefgh", [400, 200, 90, 40, 9, 4, 2, 1], k=length)).encode()
    follow = {}
    for i, symbol in enumerate(known):
        for order in range(4):
            context = (b"   " + known)[i + 3 - order:i + 3]
            follow.setdefault(context, []).append(symbol)

    def cost(context, symbol):
        seen = follow.get(context, [])
        if context and len(seen) < language.MIN_CONTEXT:
            return cost(context[1:], symbol)
        total = len(seen) + len(set(seen))
        if symbol in seen:
            return -np.log2(seen.count(symbol) / total)
        return -np.log2(len(set(seen)) / total) + (cost(context[1:], symbol) if context else 8)
    trees = language.train(spark.createDataFrame([(known.decode(), "x")], "text string, lang string"))
    text = "".join(draw.choice("abcdefghz") for _ in range(300)).encode()
    want = sum(cost((b"   " + text)[i:i + 3], x) for i, x in enumerate(text))
    got = trees.code_lengths(np.frombuffer(text, np.uint8), np.array([0, 300]))
    assert got[0, 0] == pytest.approx(want, rel=1e-5)


def test_language_with_one_short_text_is_learned(spark):
    known = [("qxz jkv", "aa")] + [("the and with", "en")] * 50
    trees = language.train(spark.createDataFrame(known, "text string, lang string"))
    new = spark.createDataFrame([("zxq vkj",), ("and the",)], "text string")
    assert [r.lang_pred for r in language.identify(new, trees).collect()] == ["aa", "en"]


def test_language_of_held_out_texts(spark):
    draw = random.Random(9)
    make = lambda words: " ".join(draw.choice(words) for _ in range(30))
    english, german = ["the", "and", "with", "thing", "where"], ["und", "der", "nicht", "schön", "weg"]
    known = [(make(english), "en") for _ in range(40)] + [(make(german), "de") for _ in range(40)]
    trees = language.train(spark.createDataFrame([*known, (None, "en"), ("x", None)],
                                                 "text string, lang string"))
    new = [(make(english), "en"), (make(german), "de"), (None, "und"), ("12 !", "und"), ("", "und")]
    got = language.identify(spark.createDataFrame(new, "text string, want string"), trees).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in got)


def test_classifiers_separate_planted_classes(spark):
    # Insults planted in invented prose.
    data = [(i, sentence(i, 40) + (" you worthless idiot!!" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(300)] + [(900, None, 0), (901, "", None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = toxicity.fit(frame.filter("doc_id % 5 > 0"), label="label")
    scores = {r.doc_id: r.score for r in model.score(frame).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in data if y is not None)
    votes = quality_neighbours.fit(frame.filter("doc_id % 5 > 0"), label="label")
    assert all(0 <= r.score <= 1 for r in quality_neighbours.score(frame, votes).collect())
