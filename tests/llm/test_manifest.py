"""The Merkle manifest against trees built level by level in plain Python."""

import zlib
from hashlib import sha256

import pytest

from fleetpulse.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tree string, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k:k + 8]) for k in range(0, len(found[-1]), 8)])
    return found


def expected(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        by_lang.setdefault(row["lang"], []).append(row)
    trees = {lang: levels([row_digest(r, r["text"]) for r in found]) for lang, found in by_lang.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = levels([trees[lang][-1][0] for lang in order])
    root, result = top[-1][0] if order else None, {}
    for lang, found in by_lang.items():
        for place, row in enumerate(found):
            path = []
            for tree, at in ((trees[lang], place), (top, order.index(lang))):
                for nodes in tree[:-1]:
                    first = at // 8 * 8
                    path.append((nodes[first:at], nodes[at + 1:first + 8]))
                    at //= 8
            text = row["text"]
            if text is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
            folded = row_digest(row, text)
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*[d for before, after in path for d in before + after])
            result[row["doc_id"]] = (trees[lang][0][place], trees[lang][-1][0], root, proof, folded, folded == root)
    return result


def made_up(n):
    """Languages of 1, 9, 600 and many rows, one of them null; texts are null, empty, long or have capitals beyond ASCII."""
    texts = [None, "", "Plain Text", "ÀÉ only accents", "x" * 5000, "lower case"]
    return [{"doc_id": k * 7 % 10007 - 50, "text": texts[k % 6], "lang": "one" if k == 0 else None if k < 10 else "ß" if k < 610 else "en",
             "source": None if k % 5 == 0 else "s", "n_chars": None if k % 4 == 0 else k, "tree": "a column of the input", "digest": "another"} for k in range(n)]


@pytest.mark.parametrize("n", [0, 1, 10, 5000])
def test_equals_trees_built_level_by_level(spark, tmp_path, n):
    rows = made_up(n)
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(found) == n
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected(rows)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [("t", 1, "a" * 64, "a" * 64)] * 3 + [("t", None, "b" * 64, "b" * 64)] * 2
    found = manifest.build_manifest(spark.createDataFrame(rows, "tree string, id long, digest string, claimed string"), ["id", "digest"]).collect()
    root = digest(*["b" * 64] * 2, *["a" * 64] * 3)
    assert len(found) == 5
    assert {r["folded_root"] for r in found} == {r["root"] for r in found} == {root}


def test_a_changed_leaf_leads_to_another_root():
    leaves = [digest(str(k)) for k in range(20)]
    nodes = manifest.sweep_up(leaves, 2)
    for place, steps in manifest.sweep_down(nodes, 2, []):
        assert manifest.fold(leaves[place], steps) == nodes[2, 0]
        assert manifest.fold(digest("changed"), steps) != nodes[2, 0]
