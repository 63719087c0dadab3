"""Corpus operators on small rows, against plain versions written for one text at a time.

All texts, addresses, numbers and credentials below are made up for these tests.
"""

from __future__ import annotations

import base64
import gzip
import math
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import byte_bpe, decontamination, kneser_ney, near_duplicates, pii, quality, secrets, sharding, token_records, warc
from tessera.llm.storage import local_path

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty"
TEXTS = [None, "", " \n\t", "Hello  world, it's 2024!\n\n  Ünï çødé \U0001f600 x", PROSE, PROSE, PROSE.upper(), PROSE + " more", "a" * 3000,
         "a b " * 400, "H̱ \x1c é <|endoftext|> don't", "short text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, source string, ids long").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.load_vocabulary(spark, path)
    for doc_id, row in by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary)).items():
        assert row.ids == plain.encode_ordinary(TEXTS[doc_id] or "")
        assert bytes(row.decoded).decode() == (TEXTS[doc_id] or "")


def test_perfect_hash_gives_each_key_a_slot():
    keys = [str(k).encode() for k in range(500)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(500))


def test_personal_data(spark):
    texts = ["write to a.b@mail.example.org_c@d.ef or call +1 (499) 555-0142 now", "10.0.0.256 and 010.0.0.255, card 4111 1111 1111 1111",
             "iban GB82 WEST 1234 5698 7654 32, ssn 123-45-6789", "4111 1111 1111 1112 and 123-45-6789", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {k: [s.kind for s in r.spans] for k, r in by_id(pii.find_personal_data(frame)).items()}
    assert kinds == {0: ["email", "email", "phone"], 1: ["ip", "card"], 2: ["iban", "ssn"], 3: [], 4: []}
    clean = by_id(pii.redact_documents(frame))
    assert clean[1].text == "10.0.0.256 and [IP], card [CARD]" and clean[3].text == texts[3] and clean[4].text is None


def test_context_words_count_for_every_number_of_a_list(spark):
    texts = ["SSN 123-45-6789, 234-56-7890, 345-67-8901, 456-78-9012 and 567-89-0123", "phone 555-123-4567 or 555-765-4321",
             "123-45-6789, 234-56-7890", "ssn 123-45-6789" + " and so on" * 5 + " 234-56-7890"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {k: len(r.spans) for k, r in by_id(pii.find_personal_data(frame)).items()} == {0: 5, 1: 2, 2: 0, 3: 1}
    assert by_id(pii.redact_documents(frame))[1].text == "phone [LOCAL_PHONE] or [LOCAL_PHONE]"


def test_quality_statistics_and_boilerplate(spark, docs):
    for doc_id, row in by_id(quality.text_statistics(docs)).items():
        words = re.findall(quality.WORD, TEXTS[doc_id] or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        assert row.n_repeat_words == len({j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)})
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
    letters = "abcdefghijklmnopqrstuvwxyz"
    pages = [(k, f"Accept our cookies, page {k}\n" + (" ".join(c + d for d in letters) if k else "ok"), "host") for k, c in enumerate(letters)]
    frame = spark.createDataFrame(pages, "doc_id long, text string, source string")
    left = by_id(quality.clean_documents(frame))
    assert set(left) == set(range(1, 26)) and not any("cookies" in r.text for r in left.values())


def test_lines_that_only_near_copies_share_are_no_boilerplate(spark):
    lines = [" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for j in range(12)) for i in range(12)]
    copies = [(k, "\n".join([*lines, f"ending {chr(97 + k % 26)}{chr(97 + k // 26)}"]), "host") for k in range(60)]
    out = quality.judge_documents(spark.createDataFrame(copies, "doc_id long, text string, source string")).collect()
    assert len(out) == 60 and all(r.kept and r.boilerplate_chars == 0 for r in out)


def test_long_lines_can_be_boilerplate(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    licence = " ".join(f"licence{c}" for c in letters)  # 233 characters
    pages = [(k, licence + "\n" + " ".join(c + d + "text" for d in letters), "host") for k, c in enumerate(letters)]
    left = quality.clean_documents(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert len(left) == 26 and not any("licence" in r.text for r in left)


def test_boilerplate_is_measured_without_spaces(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    shared = " ".join(letters)  # 26 characters in words, 51 in all
    pages = [(k, shared + "\n" + " ".join(c + d + c for d in letters[:6]), "host") for k, c in enumerate(letters)]
    out = quality.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert all(r.kept and r.boilerplate_chars == 26 for r in out)


def test_contamination_covers_windows(spark):
    items = spark.createDataFrame([("long", PROSE), ("brief", "rare phrase here"), ("none", "?!"), (None, PROSE)], "item_id string, text string")
    words = PROSE.split()
    texts = ["x " + " ".join(words[3:13]) + " y", "x " + " ".join(words[3:12]) + " y", "a Rare, phrase: here.", PROSE + " z " + PROSE, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = by_id(decontamination.find_contamination(frame, items))
    assert {k: (r.n_hit, r["items"]) for k, r in out.items()} == {0: (10, ["long"]), 1: (0, []), 2: (3, ["brief"]), 3: (40, ["long"]), 4: (0, [])}


def test_near_duplicates(spark, docs):
    out = by_id(near_duplicates.near_duplicate_classes(docs))
    assert {out[k].class_id for k in (4, 5, 6, 7)} == {4} and out[7].n_links == 4
    assert all(out[k].class_id == k and out[k].n_links == 0 for k in (0, 1, 2, 3, 8, 9, 10, 11))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_cleaning_tells_rows_with_repeated_or_missing_ids_apart(spark):
    other = " ".join(f"word{k}" for k in range(30))
    rows = [(1, PROSE), (1, PROSE), (1, other), (None, PROSE + " more"), (None, "too short"), (2, None), (2, other + " end")]
    frame = spark.createDataFrame([(k, text, "x", "extra") for k, text in rows], "doc_id long, text string, source string, ids string")

    def left(df):
        assert df.columns == frame.columns
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    assert left(quality.clean_documents(frame)) == sorted((r for r in rows if r[1] not in (None, "too short")), key=str)
    assert left(near_duplicates.drop_near_duplicates(frame)) == sorted([(None, PROSE + " more"), (None, "too short"), (1, other), (2, None)], key=str)
    items = spark.createDataFrame([("a", PROSE)], "item_id string, text string")
    assert left(decontamination.drop_contaminated(frame, items)) == sorted((r for r in rows if r[1] is None or "three" not in r[1]), key=str)


RANKS = secrets.word_ranks("the and with that have from this required massachusetts authentication".split())


def test_guess_cost_and_secrets(spark):
    assert secrets.guess_cost("password1999", RANKS) < secrets.guess_cost("vK9#qLw2", RANKS) and secrets.guess_cost("ab" * 50_000, RANKS) < 10
    texts = ['api_key = "abcdef123456xyz"', "password: changeme", "password: vK9#qLw2!x", "AKIAABCDEFGHIJKLMN", None]
    out = by_id(secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {k: [s.kind for s in r.spans] for k, r in out.items()} == {0: ["assign"], 1: [], 2: ["guarded"], 3: ["access"], 4: []}


@pytest.mark.parametrize("text", [
    "password: QzXvKpLmWr", "password is QzXvKpLmWrTyBn", "DB_PASSWORD=p@ss!9Kx#Lq2", "client_secret: vK9#qLw2",
    "password        = vK9#qLw2!x", "SECRET_KEY = vK9#qLw2!x", "Bearer   vK9#qLw2!x"])
def test_secrets_of_letters_and_in_settings(text):
    assert [(text[start:end], kind) for start, end, kind, _ in secrets.secret_spans(text, RANKS)] == [(re.split("[ =]", text)[-1], "guarded")]


@pytest.mark.parametrize("text", ["password: required", "The secret is Massachusetts", "the token is authentication"])
def test_words_are_no_secrets(text):
    assert secrets.secret_spans(text, RANKS) == []


@pytest.mark.parametrize("value", ["${DB_PASSWORD_VALUE}", "https://example.org/login/page", "{{ vault.secret_9x }}", "$(cat /run/key_7Q)", "%APP_PASS_WORD%"])
def test_references_are_no_secrets(value):
    assert secrets.secret_spans(f"password is {value}", RANKS) == []


def test_a_login_in_an_address_is_a_secret():
    assert secrets.secret_spans("token is https://me:vK9#qLw2@example.org/", RANKS)


def test_long_texts_take_time_in_proportion():
    def seconds(run, *given):
        start = time.process_time()
        run(*given)
        return time.process_time() - start

    settings = "password = aaaabbbbcccc\n" * 4000
    heads = "<head><p>x</p>" * 3000
    for run, text in ((lambda t: secrets.secret_spans(t, RANKS), settings), (warc.plain_text, heads)):
        seconds(run, text)
        assert seconds(run, text * 4) < 10 * seconds(run, text) + 0.2


def test_language_model_of_no_texts(spark, docs):
    rows = by_id(kneser_ney.score(docs, kneser_ney.train(docs.limit(0))))
    assert len(rows) == len(TEXTS) and all(r.n_known == 0 and math.isfinite(r.score) for r in rows.values())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(k, f"text {k // 3}" if k < 60 else "hot" if k < 160 else f"single {k}") for k in range(400)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    shards = {s: sorted(r.slot for r in out if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) and len(slots) in (57, 58) for slots in shards.values())
    place = {r.doc_id: r.shard for r in out}
    assert sum(len({place[k + j] for j in range(3)}) > 1 for k in range(0, 60, 3)) <= 4


def test_large_groups_stay_in_as_few_shards_as_hold_them(spark):
    rows = [(k, "vast" if k < 300 else "large" if k < 420 else f"pair {k // 2}" if k < 1000 else f"single {k}") for k in range(2000)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(Counter(r.shard for r in out).values()) == [125] * 16 and len({(r.shard, r.slot) for r in out}) == 2000
    place = {r.doc_id: r.shard for r in out}
    assert len({place[k] for k in range(300)}) == 3 and len({place[k] for k in range(300, 420)}) == 1
    assert all(place[k] == place[k + 1] for k in range(420, 1000, 2))


def torn_by_packing(sizes, rooms):
    """Groups that don't fit when the largest come first and each goes where most room is left."""
    torn = 0
    for size in sorted(sizes, reverse=True):
        s = max(range(len(rooms)), key=rooms.__getitem__)
        torn += rooms[s] < size
        rooms[s] -= size if rooms[s] >= size else 0
    return torn


@pytest.mark.parametrize("seed", [1, 2])
def test_shards_tear_no_more_groups_than_packing_does(spark, seed):
    draw = np.random.default_rng(seed)
    sizes = [int(n) for n in draw.choice([2, 3, 5, 17, 40], 60)] + [90]  # hardly any rows are free to fill gaps
    texts = [f"text {g}" for g, size in enumerate(sizes) for _ in range(size)] + ["", None] * 5
    out = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=6).collect()
    rooms = [(len(texts) + s) // 6 for s in range(6)]
    for s in range(6):
        assert sorted(r.slot for r in out if r.shard == s) == list(range(rooms[s]))
    places = {}
    for r in out:
        places.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert sum(len(p) > 1 for p in places.values()) <= torn_by_packing([*sizes, 10], rooms)


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_is_a_distribution(spark, order):
    train = spark.createDataFrame([(0, "a b a c a b"), (1, "b a b c c d"), (2, None)], "doc_id long, text string")
    model = kneser_ney.train(train, order)
    asked = ["", "a", "b", "c", "d", "new"]  # after no word: the end, each known word, an unknown one
    real = np.zeros(order * len(asked), bool)
    real[order - 1 :: order] = True
    tokens, first, _ = kneser_ney._tokens(pa.array(asked), order)
    next_word = [tokens[s : s + order] for s in first]
    log, _ = kneser_ney._log_probabilities(model, np.concatenate(next_word), real)
    assert math.isclose(sum(10**log), 1.0, rel_tol=1e-9)
    assert by_id(kneser_ney.score(train, model))[2].n_tokens == 1


def test_language_model_looks_further_back_than_one_word(spark):
    train = spark.createDataFrame([(0, "a b c"), (1, "x b d")] * 2, "doc_id long, text string")
    asked = spark.createDataFrame([(0, "a b c"), (1, "a b d")], "doc_id long, text string")
    out = by_id(kneser_ney.score(asked, kneser_ney.train(train)))
    assert out[0].score > out[1].score + 0.1


def test_language_model_takes_few_bytes_for_each_ngram(spark):
    words = np.random.default_rng(5).zipf(1.3, 200_000) % 50_000
    texts = [(k, " ".join(map(str, words[k * 1000 : k * 1000 + 1000]))) for k in range(200)]
    model = kneser_ney.train(spark.createDataFrame(texts, "doc_id long, text string"))
    files = [os.path.join(top, name) for top, _, names in os.walk(local_path(model.folder)) for name in names]
    grams = sum(len({tuple(words[k : k + n]) for k in range(len(words) - n + 1)}) for n in (1, 2, 3))
    assert sum(map(os.path.getsize, files)) < 12 * grams


def test_words_that_end_in_a_mark_in_lower_case(spark, tmp_path):
    texts = ["BİLGİ. bilgi.", "İ.İ,x İ", "DİKKATİ!", "i̇. é. É? ǅ. Σ. ß,", "a.b c..d 'x' …", "٣. ⅷ, ½."]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = token_records.write_token_records(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path))
    for row in token_records.read_token_records(spark, str(tmp_path), files).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 1]


def test_token_records_round_trip(spark, docs, tmp_path):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = token_records.write_token_records(docs, str(tmp_path))
    before = 0
    for row in sorted(token_records.read_token_records(spark, str(tmp_path), files).collect(), key=lambda r: r.start):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1] and row.start == before
        before += len(ids)
    with pytest.raises(ValueError):
        token_records.unframe(token_records.frame(b"abc")[:-1] + b"\0")


def test_derived_page_records(spark, tmp_path):
    page = "<html lang=en><head><title>T &amp; t</title></head><body><p>One<br>two<script>x</script></p><a href='/n'>n</a></body>"
    pages = spark.createDataFrame([(1, "http://example.org/", page), (2, None, None)], "page_id long, url string, html string")
    records = warc.derive_records(pages)
    first = {r.warc_type: r for r in records.where("page_id = 1").collect()}
    assert first["conversion"].block == "One\ntwo\nn" and "title: T & t\r\n" in first["metadata"].block
    assert first["conversion"].refers_to == first["metadata"].refers_to and records.count() == 4
    files = warc.write_records(records, str(tmp_path)).collect()
    data = b"".join(gzip.decompress((tmp_path / f.file).read_bytes()) for f in files)
    assert data.count(b"WARC/1.1\r\n") == 4


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>x</title><body><p>All the text</p></body></html>", "All the text"),
    ("<head>\n<meta charset=utf-8><title>a <b> tag</title><script>'<p>'</script><p>All<p>the text", "All\nthe text"),
    ("<head><title>x</title>All the text", "All the text"),
    ("<head><title>x</title><body>All <code>&lt;/head></code> the text</head>", "All </head> the text"),
    ("<head><script>'<body>'</script><title>x</title></head>All the text", "All the text"),
    ("<head><title>x<body>All the text", "All the text")])
def test_a_head_without_end_tag_ends_before_the_text(page, text):
    assert warc.plain_text(page) == text
