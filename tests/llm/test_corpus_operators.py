"""Corpus operators against brute-force versions, on small texts made up for the tests.

The texts cover nulls, empty and very long ones, repeated rows and ids, and clashing column names.
"""

import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm import decontamination, exact_dedup, mixing, near_duplicates, personal_data, token_counts, token_store, warc
from fleetpulse.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeionrstlhé") for _ in range(rng.randint(1, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), "  ".join(base), None, "", " \t\n", "one two", "One  two", "one two three four five",
             " ".join(prose(2, 40_000)), "x" * 50_000, "It's 12½ <|endoftext|> Ünïcode 日本 x́ 'S '!'s", " ".join(base[:30] + prose(3, 30))]
    rows = [(k, t, "en", f"s{k % 3}" if k % 5 else None, "clash") for k, t in enumerate(texts)]
    return [*rows, rows[0], (None, "null id", None, None, None), (None, "one two", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def by_text(rows):
    return sorted(rows, key=str)


def test_token_counts_equal_the_library(docs, rows):
    path, library = tokenizer("byte_bpe_50k.json")
    want = [(i, len((t or "").encode()), n := len(library.encode(t or "").ids), n > 512) for i, t, *_ in rows]
    assert by_text(map(tuple, token_counts.count_tokens(docs, path, limit=512).collect())) == by_text(want)


def test_token_store_round_trip(spark, docs, rows):
    path, library = tokenizer("word_bpe_49k.json")
    folder = new_run_dir(spark, "tokens")
    token_store.write_token_store(docs, folder, path, end_id=2)
    found = token_store.read_token_store(spark, folder).orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.ids) == (doc_id, start, ids)
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_grammar_decodes_any_stretch():
    ids = np.array([random.Random(k // 7 % 5).randrange(50) for k in range(9000)], dtype=np.uint32)
    grammar = token_store.compress(ids)
    assert len(grammar) < ids.nbytes
    for a, b in ((0, None), (0, 1), (17, 4000), (8999, 9000), (50, 50), (8000, 20_000)):
        assert token_store.decompress(grammar, a, b).tolist() == ids[a:b].tolist()


def test_exact_duplicates(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert by_text(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == by_text(want)


def test_near_duplicates(docs, rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 0.85).collect() if r.doc_id is not None}
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    for a, x in sets.items():
        linked = [b for b, y in sets.items() if a == b or x and y and 100 * len(x & y) >= 85 * len(x | y)]
        assert (found[a].n_shingles, found[a].component_id, found[a].kept) == (len(x), min(linked), a == min(linked))


def test_near_duplicates_link_pairs_that_signatures_miss(spark):
    # Made-up words whose signatures differ far more than those of other pairs with 37 of 43 shingles in common.
    rng = random.Random(20603)
    words = [f"w{rng.randrange(10**6)}" for _ in range(44)]
    other = words[3:] + [f"v{rng.randrange(10**6)}" for _ in range(3)]
    found = near_duplicates.near_duplicates(spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string"), 0.85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1}


def test_large_sets_are_told_apart_without_comparing_them():
    shingles = np.random.default_rng(7).integers(0, 2**63, 20_000, dtype=np.uint64)
    one = np.sort(shingles[:5000])
    def alike(other, tell=near_duplicates.fine_parities):
        return near_duplicates.alike_by_parities(tell(one), tell(other), len(one) + len(other), 85)
    # 4700 of 5300 shingles in common, 4300 of 5000 with a set of fewer classes, then none and half of them.
    assert alike(np.sort(shingles[300:5300])) and alike(one[:4300])
    assert alike(shingles[10_000:15_000], near_duplicates.parities)
    assert not alike(shingles[10_000:15_000]) and not alike(shingles[2500:7500])
    assert near_duplicates.alike_by_parities(near_duplicates.fine_parities(shingles[:4096]), near_duplicates.fine_parities(shingles[:4097]), 8193, 85)


def test_shared_keys_send_the_index_around_once(spark):
    index = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 3, 7), (4, 4, 8), (5, 5, 9), (6, 5, 9)], "id long, component long, key long")
    found = near_duplicates.shared_keys(index, "component")
    assert sorted(map(tuple, found.select("id", "key", "members").collect())) == [(1, 7, 3), (2, 7, 3), (3, 7, 3)]
    assert sorted(r.id for r in near_duplicates.shared_keys(index, "id").collect()) == [1, 2, 3, 5, 6]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_of_sets_alike_enough_some_parts_are_too():
    rng = np.random.default_rng(4)
    for size in (100, 2047, 2100, 2400, 4500, 30_000):
        both = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        one, other = both[:-(-len(both) * 93 // 100)], both[len(both) * 8 // 100:]
        assert 100 * (len(one) + len(other) - len(both)) >= 85 * len(both)
        for a, b in ((one, other), (one, both), (both, other)):
            a, b = (dict(near_duplicates.parts_of(s, 85)) for s in (a, b))
            assert any(100 * len(np.intersect1d(a[k], b[k])) >= 85 * len(np.union1d(a[k], b[k])) for k in a.keys() & b.keys())


def test_parities_of_parts_tell_large_sets_apart():
    rng = np.random.default_rng(5)
    one, other = (dict(near_duplicates.parts_of(np.unique(rng.integers(0, 2**63, 20_000, dtype=np.uint64)), 85)) for _ in range(2))
    tell = near_duplicates.parities
    assert one.keys() == other.keys()
    assert not any(near_duplicates.alike_by_parities(tell(one[k]), tell(other[k]), len(one[k]) + len(other[k]), 85) for k in one)


def test_near_duplicates_follow_chains(spark):
    # Each text shifts one word further along the same prose: only neighbours are alike enough.
    words = prose(9, 400)
    chain = [(k, " ".join(words[4 * k:4 * k + 100])) for k in range(60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), 0.85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_benchmark_hits(spark, docs, rows):
    passage = " ".join(prose(1, 300)[100:115])
    items = [(1, passage.upper()), (2, "two; THREE"), (3, None), (4, "...")]
    found = {str((r.doc_id, r.text)): r for r in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words_of(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {tuple(w[k:k + 10]): i for i, t in items if (w := words_of(t)) for k in range(max(len(w) - 10, 0) + 1)}
    for doc_id, text, *_ in rows:
        words, hit, held = words_of(text), set(), set()
        for n in (2, 10):
            for k in range(len(words) - n + 1):
                if item := windows.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    held.add(str(item))
        row = found[str((doc_id, text))]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(held), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()


def test_mix_reaches_its_targets(docs, rows):
    found = mixing.taken_words(mixing.mix_sources(docs)).collect()
    assert by_text((r.doc_id, r["size"]) for r in found) == by_text((i, len(WORD.findall(t or ""))) for i, t, *_ in rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    for target in {r.target for r in found}:
        assert sum(r.taken for r in found if r.target == target) == pytest.approx(target, abs=2)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found), abs=4)


def test_archives_round_trip(spark):
    # The payload holds what looks like the start of another record.
    tricky = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [(1, "http://a.example/", tricky), (2, "http://b.example/", tricky), (3, None, "é" * 10), (4, "http://c.example/", "é" * 10), (5, "x", None), (6, "y", "")]
    folder = new_run_dir(spark, "warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.capture_id: r for r in warc.assemble_captures(warc.read_records(spark, folder)).collect()}
    assert len(found) == len(pages)
    for page_id, url, html in pages:
        row, payload = found[f"<urn:capture:{page_id}:response>"], (html or "").encode()
        assert row.metadata.fields["capture"] == str(page_id) and row.request.record_type == "request"
        assert (row.response.target_uri, row.response.payload_bytes, row.response.payload_digest) == (url, len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id == 1
        assert row.response.record_type == ("revisit" if revisit else "response")
        assert row.response.refers_to == ("<urn:capture:2:response>" if revisit else None)
        assert row.response.payload == (None if revisit else payload)


def test_strict_personal_data_equals_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(["1", "25", ".", ".", "@", "a", "b-", " ", "+", "é", "1.2.3.4"]) for _ in range(rng.randint(0, 20)))
        want = [(m.start(), m.end(), "email") for m in email.finditer(text)]
        want += [(m.start(), m.end(), "ip") for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.strict_spans(text) if s[2] in ("email", "ip")] == sorted(want, key=lambda s: (s[0], s[2]))


def test_personal_data_in_looser_forms(spark):
    # Names and numbers are made up.
    texts = ["call 555-123-4567 now", "mail jane (at) corp.org", "since 2023-11-12", "+1 (626) 555-5759 and 4111 1111 1111 1111", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [[(s.kind, s.by_format) for s in r.s] for r in docs.select(personal_data.find_spans(docs, personal_data.trained_selector()).alias("s")).collect()]
    assert found == [[("phone", False)], [("email", False)], [], [("phone", True), ("card", True)], [], []]


@pytest.mark.parametrize("job", [
    exact_dedup.exact_duplicates, near_duplicates.near_duplicates, lambda d: mixing.taken_words(mixing.mix_sources(d)),
    lambda d: decontamination.benchmark_hits(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
