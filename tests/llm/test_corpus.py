"""The corpus operators against brute-force versions, on small documents made up for these tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import bitmaps, bpe, language, passages, privacy, quality, resharding, similarity, vectors, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string"


def _texts():
    """Random sentences, copies, near copies, shared passages and odd texts."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    shared = make(30)
    texts = [make(rng.randint(1, 120)) for _ in range(40)]
    texts += [t + " " + shared + " " + make(20) for t in texts[:8]] + texts[:6]
    texts += [" ".join("x" if i == 3 else w for i, w in enumerate(t.split(" "))) for t in texts[8:20]]
    return texts + [None, "", " \n\t", "one", "One", "a " * 3000, "é\x0bü\rß  ç", "spam " * 40 + "\n" + "spam " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "a"][i % 4], "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_passages(docs, empty):
    first, expected = {}, {}
    split = {i: WORD.findall(t or "") for i, t in enumerate(_texts())}
    for i, w in split.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in split.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in _rows(passages.remove_repeats(docs)).items()} == expected
    assert passages.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, empty):
    sets = {}
    for i, t in enumerate(_texts()):
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = _rows(similarity.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similarity.near_duplicates(empty).count() == 0


def test_word_statistics(docs):
    for i, r in _rows(quality.word_statistics(docs)).items():
        w = WORD.findall(_texts()[i] or "")
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        often = Counter(windows)
        assert (r.n_words, r.n_repeat_words) == (len(w), len({k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}))


def test_boilerplate_goes_and_copies_stay(spark):
    own = [f"text number {'abcdefghij'[i % 10] * (i + 1)}" for i in range(30)]
    rows = [(i, f"{t}\nAll rights reserved {i}", "a", None) for i, t in enumerate(own)] + [(100 + i, "one copied line\nand another", "a", None) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = _rows(quality.drop_frequent_lines(docs, quality.frequent_lines(docs)))
    assert all(cleaned[i].text == t for i, t in enumerate(own))
    assert all(r.text == "one copied line\nand another" and not r.depleted for i, r in cleaned.items() if i >= 100)


def test_boilerplate_is_found_whatever_its_wording(spark):
    footers = ["privacy policy", "about us", "contact", "all rights reserved", "terms of use", "back to top", "sign in", "imprint"]
    own = [f"text number {'abcdefghij'[i % 10] * (i + 1)}" for i in range(30)]
    docs = spark.createDataFrame([(100 * k + i, f"{t}\n{footer}", footer, None) for k, footer in enumerate(footers) for i, t in enumerate(own)], SCHEMA)
    found = {r.host: len(r.frequent) for r in quality.frequent_lines(docs).collect()}
    assert found == dict.fromkeys(footers, 1)


def test_flow_moves_only_the_surplus():
    flow = resharding.cheapest_flow([10, 2, 6], [6, 6, 6])
    assert [sum(row) for row in flow] == [10, 2, 6] and sum(flow[i][i] for i in range(3)) == 14


def test_resharding(docs, empty):
    placed = resharding.reshard(docs, F.pmod("doc_id", F.lit(3)), 4)
    rows = resharding.with_slots(resharding.rewrite(placed), ["doc_id"]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_texts())))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert resharding.reshard(empty, F.lit(0), 4).count() == 0


def test_equal_texts_move_together(spark):
    # Groups of copies of many sizes; only the last weighs more than a shard.
    copies = [1] * 400 + [2, 3, 5, 8, 13, 21, 34, 55] * 5 + [900]
    rows = [(f"text {i} " + "x" * 90,) for i, n in enumerate(copies) for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string")
    placed = resharding.reshard(docs, F.pmod(F.xxhash64("text"), F.lit(3)), 4).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in placed:
        shards[r.text].add(r.shard)
        sizes[r.shard] += len(r.text) + 1
    assert len(placed) == len(rows) and [t for t, found in shards.items() if len(found) > 1] == [rows[-1][0]]
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_encoding_round_trip(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for i, r in _rows(bpe.decode(bpe.encode(docs, ranks), ranks)).items():
        assert bytes(r.data).decode() == (_texts()[i] or "")
    with open(ranks, "rb") as file:
        codec = bpe.Codec(file.read())
    rng = random.Random(3)
    for _ in range(300):
        piece = "".join(rng.choices("theinorßé", k=rng.randint(1, 25))).encode()
        assert codec.encode_piece(piece) == bpe.merge_by_rank(piece, codec.ranks)


def test_archives(spark, tmp_path):
    # The last payload holds what separates records.
    html = ["<p>a</p>", "<p>a</p>", None, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/warc", "2025-01-01T00:00:00Z")
    rows = {r.response.target_uri: r for r in warc.assemble(warc.read_records(spark, f"{tmp_path}/warc")).collect()}
    assert {u: r.response.record_type for u, r in rows.items()} == {f"http://h/{i}": "revisit" if i == 0 else "response" for i in range(4)}
    assert bytes(rows["http://h/3"].response.block).endswith(html[3].encode()) and all(r.request and r.metadata for r in rows.values())


def test_payloads_are_measured_as_read(spark, tmp_path):
    html = ["<p>a</p>", "<p>a</p>", "é", None]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/warc", "2025-01-01T00:00:00Z")
    records = warc.read_records(spark, f"{tmp_path}/warc")
    sha1 = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    found = lambda r: {x.target_uri[-1]: (x.payload_bytes, x.payload_digest) for x in warc.payloads(warc.assemble(r)).collect()}
    assert found(records) == {str(i): (len((h or "").encode()), sha1((h or "").encode())) for i, h in enumerate(html)}
    # A response damaged on disk shows in its own row and in that of its revisit.
    damaged = records.withColumn("block", F.when(F.col("target_uri").endswith("1"), F.expr("substring(block, 1, length(block) - 1)")).otherwise(F.col("block")))
    assert found(damaged)["1"] == found(damaged)["0"] == (7, sha1(b"<p>a</p"))


def test_revealing_terms(spark):
    # Made-up people: one word stands beside one address again and again, and nowhere else.
    rows = [(i, f"{'abcdefghij'[i] * 4} note {i} from Zorblax at jo@x.example about item {i}", None, None) for i in range(10)]
    rows += [(100 + i, f"a note about item {i} from someone", None, None) for i in range(90)] + [(999, None, None, None)]
    done = _rows(privacy.sanitise(spark.createDataFrame(rows, SCHEMA)))
    assert all("Zorblax" not in done[i].text and "jo@x" not in done[i].text and "[email]" in done[i].text for i in range(10))
    # Every text has a word of its own, which reveals nothing.
    assert all(f"{'abcdefghij'[i] * 4} note {i} from" in done[i].text for i in range(10))
    assert all(done[100 + i].text == rows[10 + i][1] and not done[100 + i].spans for i in range(90)) and done[999].text is None


def test_terms_of_rare_entities_and_far_terms_despite_copies(spark):
    # Made-up people: one address in two texts, with a name far from it; one of the texts is copied.
    far = " ".join(["filler"] * 30)
    rows = [(i, f"Quimbly {far} {'one' if i else 'two'} note at jo@x.example", None, None) for i in (0, *[1] * 40)]
    rows += [(100 + i, f"{far} one two note at item {i}", None, None) for i in range(200)]
    done = privacy.sanitise(spark.createDataFrame(rows, SCHEMA)).where("doc_id < 100").collect()
    assert len(done) == 41 and all("Quimbly" not in r.text and far in r.text and "note at [email]" in r.text for r in done)


def test_language_model(docs):
    scored = _rows(language.score(docs, F.col("doc_id") % 7 != 2))
    tokens = {i: WORD.findall((t or "").lower()) + [""] for i, t in enumerate(_texts())}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (scored[i].n_tokens, scored[i].n_known, scored[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert abs(scored[i].base_score - base) < 1e-6 and scored[i].score < 0


def test_pairs_seen_once_count(spark):
    own = [f"v{i}" for i in range(60)]
    texts = [" ".join(own), *["common words again and again"] * 50, " ".join(own), " ".join(own[::-1])]
    scored = _rows(language.score(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), F.col("doc_id") < 51))
    assert abs(scored[51].base_score - scored[52].base_score) < 1e-6 and scored[51].score > scored[52].score + 30


def test_count_filter_grows_with_its_entries(spark, monkeypatch):
    # So few entries only need several bitmaps if each is to have many bits.
    monkeypatch.setattr(language, "SPARE", 1 << 13)
    number = F.col("id") % 9 + 1
    rows = spark.range(40_000).select(F.xxhash64("id").alias("gram"), number.alias("n"))
    held = language._filter(rows.limit(20_000))
    kept = {r.gram: r.n for r in rows.limit(20_000).collect()}
    asked = np.array([r.gram for r in rows.collect()])
    found = language.recalled(held, asked.view(np.uint64))
    exact = np.array([2 ** (int(kept[g]).bit_length() - 1) if g in kept else 0 for g in asked.tolist()])
    assert len(held) == 4 > bitmaps.KEPT and (found == exact).all()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.integers(-50, 50, (300, 6)), np.repeat(rng.integers(-50, 50, (1, 6)), 80, axis=0)])
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None), (1001, [1, None])]
    found = defaultdict(list)
    for r in vectors.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 380, 50):
        scores = points @ points[q]
        assert found[q] == [(int(i), int(scores[i])) for i in np.lexsort((np.arange(380), -scores)) if i != q][:5]
    assert len(found) == 8


def test_digests_agree_with_the_standard_library(spark):
    row = spark.range(1).select(warc.base32_sha1(F.lit("abc")).alias("a"), F.crc32(F.lit("abc").cast("binary")).alias("b")).first()
    assert row.a == base64.b32encode(hashlib.sha1(b"abc").digest()).decode() and row.b == zlib.crc32(b"abc")
