"""Each operator against a brute-force version or an exact round trip, on rows made up for the test.

All texts, secrets and labels here are invented.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowguard.llm import (
    contamination,
    huffman,
    lines,
    neighbours,
    packing,
    secrets,
    simhash,
    substrings,
    toxicity,
    warc,
)
from rowguard.llm.tokens import tokenizer_file
from rowguard.llm.words import NOT_ALPHANUMERIC, Alphabet
from rowguard.session import run_dir

DOCS = "doc_id long, text string, order_id string"  # the last column clashes with a name used inside


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS).repartition(3)


ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "one two"), (5, " \n\n a  b\t"), (6, "word " * 40_000), (7, "été, Ça.\nİ ")]


def ids(path, text, end):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


def test_coded_ids_round_trip(spark):
    path, folder = tokenizer_file("word_bpe_49k.json"), run_dir(spark, "coded")
    huffman.write_corpus(docs(spark, ODD), folder, path, end_id=1)
    rows = sorted(huffman.read_corpus(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 3, 5, 6, 7]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows[:-1])]).tolist()
    want = sorted(zlib.crc32(np.array(ids(path, t, 1), "<u4").tobytes()) for _, t in ODD)
    assert sorted(zlib.crc32(r["ids"]) for r in rows) == want


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([2**i for i in range(30)])
    lengths = huffman.code_lengths(counts, 18)
    assert lengths.max() == 18 and sum(2.0**-lengths) == 1
    assert huffman.code_lengths(np.array([1, 1, 2, 4]), 18).tolist() == [3, 3, 2, 1]


def test_packing_keeps_every_id_once_with_little_padding(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(docs(spark, ODD), path, end_id=0).collect()
    whole = sorted(ids(path, t, 0) for _, t in ODD)
    by_doc = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        by_doc.setdefault((r["doc_id"], r["doc_tokens"]), []).append(r)
    assert sum(r["length"] for r in rows) == sum(map(len, whole))
    long = by_doc[6, len(ids(path, ODD[6][1], 0))]
    assert np.frombuffer(b"".join(r["ids"] for r in long), "<u4").tolist() == ids(path, ODD[6][1], 0)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 1024 and len(ends) <= sum(map(len, whole)) / 1024 + 1


def test_repeated_word_windows_are_removed(spark):
    rng, texts = random.Random(3), []
    for i in range(60):  # periodic and overlapping texts
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.choice([5, 21, 60]))]
        if texts and rng.random() < 0.5:
            words += rng.choice(texts)[1].split()
        texts.append((i, " ".join(words)))
    first = {}
    for i, text in texts:
        words = text.split()
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at : at + 20]), (i, at))
    want = {}
    for i, text in texts:
        words = text.split()
        gone = {at + k for at in range(len(words) - 19) if first[tuple(words[at : at + 20])] < (i, at) for k in range(20)}
        want[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    assert {r["doc_id"]: r["text"] for r in substrings.without_repeats(docs(spark, texts)).collect()} == want
    assert substrings.without_repeats(docs(spark, ODD)).count() == len(ODD)


def test_repeated_line_windows_are_removed(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nz"), (4, "\n\n\n\n"), (5, "\n\n\n\n"), (6, None)]
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs(spark, texts)).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "a\nb\nz", 4: "\n\n\n\n", 5: "\n\n\n\n", 6: ""}


def test_repeated_documents_of_one_or_two_lines_are_removed(spark):
    texts = [(1, "a"), (2, "a\nb"), (3, "a"), (4, "a\nb"), (5, "b"), (6, "a\nb\nc"), (7, "\n"), (8, "\n"), (9, "a\n"), (9, "a\n")]
    got = sorted((r["doc_id"], r["text"], r["n_lines"], r["n_removed"]) for r in lines.without_repeated_lines(docs(spark, texts)).collect())
    gone = {3: 1, 4: 2}
    assert got == [(i, "" if i in gone else t, t.count("\n") + 1, gone.get(i, 0)) for i, t in texts]


def test_benchmark_windows_are_found(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, ""), (4, None)], "item_id long, text string")
    texts = [(1, "x " + item.upper() + " y"), (2, " ".join(f"w{i}" for i in range(12))), (3, "a Short, one b"), (4, None)]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination.contamination(docs(spark, texts), items).collect()}
    assert got == {1: (22, 20, ["1"]), 2: (12, 0, []), 3: (4, 2, ["2"]), 4: (0, 0, [])}


def test_fingerprints_four_bits_apart_are_linked(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    near = base
    for bit in rng.sample(range(64), 4):
        near ^= 1 << bit
    values = [np.uint64(x).view(np.int64).item() for x in (base, near, rng.getrandbits(64))]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).distinct().collect()
    assert [{*r} for r in found] == [set(values[:2])]


def test_one_of_each_group_of_near_duplicates_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(4, text), (2, text), (2, text), (9, text + " more"), (5, "something else altogether here"), (None, text), (7, None)]
    kept = simhash.without_near_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "order_id"] and sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 7]


def test_best_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 8)]
    got = neighbours.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 5)
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = [
        (q, rank + 1, i, -s)
        for q in range(0, 300, 50)
        for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5])
    ]
    assert sorted(map(tuple, got.collect())) == want


def test_best_inner_products_may_all_be_far_below_zero(spark):
    rows = [(0, [1000.0])] + [(i, [-1000.0 - i]) for i in range(1, 21)]
    got = neighbours.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 5)
    assert sorted(map(tuple, got.collect())) == [(0, i, i, -(256**2) * 1000 * (1000 + i)) for i in range(1, 6)]


def test_secrets_behind_constants_are_found():
    text = 'K = "Zx81mQpL77tR"\ndb_credentials = K\npassword=hunter22\ncolour = "blue"'  # invented
    fixed, spans = secrets.secret_spans(text)
    assert [text[a:b] for a, _, b, _ in fixed] == ["password=hunter22"]
    assert [text[a:b] for a, _, b, kind in spans if kind == "literal"] == ["Zx81mQpL77tR"]
    assert secrets.secret_spans("") == ([], [])


def test_passwords_with_punctuation_are_found_whole():
    text = 'db_password = "Summer24!kQ#9"\npassword=hunter22'  # invented
    fixed, spans = secrets.secret_spans(text)
    assert [text[a:b] for a, _, b, _ in fixed] == ['password = "Summer24', "password=hunter22"]
    assert [text[a:b] for a, _, b, kind in spans if kind == "literal"] == ["Summer24!kQ#9"]


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    rng = random.Random(2)
    texts = []
    for i in range(600):
        words = [f"w{rng.randint(0, 300)}" for _ in range(60)]
        if i % 5 == 0:
            words[rng.randint(0, 50)] = rng.choice(["grumbl", "snarkle"])  # stand-ins for insults
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in texts], "doc_id long, toxic int")
    table = docs(spark, [*texts, (None, None)])
    found = toxicity.scored(table, toxicity.fitted(table, labels)).where(toxicity.held_out()).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found) >= 0.95 * len(found)
    with pytest.raises(ValueError):
        toxicity.fitted(table, labels.where("toxic = 0"))


def test_every_telling_word_keeps_its_score(spark):
    texts = [" ".join(f"{c}{i}" for i in range(51_000)) for c in "ab"]
    known = [i for i in range(200) if zlib.crc32(str(i).encode()) % toxicity.FOLDS][:66]
    rows = [(i, k % 2, texts[k % 2 if k >= 6 else 1 - k % 2]) for k, i in enumerate(known)]  # one in eleven has the other kind's words
    labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, toxic int")
    model = toxicity.fitted(docs(spark, [(i, t) for i, _, t in rows]), labels)
    alphabet = Alphabet(NOT_ALPHANUMERIC, fold_case=True)
    words = np.concatenate([alphabet.word_hashes(text.encode()) for text in texts])
    assert len(words) == 102_000 and np.isin(words, model.words).all()


def test_inflected_insults_are_known_by_their_beginning(spark):
    rng = random.Random(6)
    texts = []
    for i in range(900):
        words = [f"{rng.choice('abcdefgh')}{rng.randint(0, 99)}word" for _ in range(rng.choice([8, 60]))]
        if i % 5 == 0:
            words[rng.randrange(len(words))] = f"snarkl{rng.randint(0, 10**6)}"  # a stand-in for an insult, never twice the same
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in texts], "doc_id long, toxic int")
    table = docs(spark, texts)
    found = toxicity.scored(table, toxicity.fitted(table, labels)).where(toxicity.held_out()).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found) >= 0.97 * len(found)


def test_segments_are_maximal():
    assert toxicity.segments(np.array([2, 4, 300]), np.array([3.0, 2.0, 1.0])) == [(2, 3, pytest.approx(5 - toxicity.DRIFT)), (300, 1, pytest.approx(1.0))]


def test_archive_conversion_keeps_one_copy_of_a_payload(spark):
    intro = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    parts = [b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(intro), intro, b"\n"]
    for serial, payload in ((3, b"p" * 2000), (8, b"p" * 2000), (5, b"small"), (6, b"small"), (9, b"q" * 1500), (7, b"q" * 1500)):
        size = b"Content-Length: %d" % len(payload) if b"p" in payload else b"Transfer-Encoding: chunked"
        body = b"HTTP/1.1 200 OK\r\nSerial: %d\r\n%s\r\n\r\n" % (serial, size) + payload
        parts += [b"http://a b/ 1.2.3.4 20200102030405 text/html %d\n" % len(body), body, b"\n"]
    archives = spark.createDataFrame([("t.arc", b"".join(parts))], "path string, content binary")
    folder = run_dir(spark, "warc-test")
    warc.convert(archives, folder, "Serial")
    rows = {r["serial"]: r for r in warc.read_warc(spark, folder, "Serial").collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == dict.fromkeys((5, 6, 8, 9), "response") | dict.fromkeys((3, 7), "revisit")
    assert rows[7]["payload_bytes"] == 1500
    assert rows[3]["refers_to_id"] == rows[8]["record_id"] and rows[3]["payload_bytes"] == 2000
    assert rows[3]["payload_digest"] == rows[8]["payload_digest"] and rows[8]["payload"] == b"p" * 2000


def test_pipeline_stages_keep_the_columns_of_documents(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    own = ("score", "passages", "n_lines", "n_removed", "n_words", "n_hit", "items")  # names that operators use as well
    table = table.select("*", *(F.concat(F.lit(c), "doc_id").alias(c) for c in own))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns
        rows = kept.select("doc_id", *own).collect()
        assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in own)
    empty = table.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
