"""Aligned tokens against both libraries' encodings of whole texts."""

import collections
import os
import random
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetpulse.llm import queries, token_alignment


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def ends(tokens):
    found, at = {}, 0
    for k, token in enumerate(tokens):
        at += len(token)
        found[at] = k
    return found


def expected(libraries, texts):
    tokenizer, model = libraries
    a_bytes, b_bytes = token_alignment.byte_level_tokens(tokenizer), token_alignment.piece_tokens(model)
    per_text, counts = [], collections.Counter()
    for text in texts:
        a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        spaced = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes[i] for i in a) != spaced or b"".join(b_bytes[i] for i in b) != spaced:
            per_text.append((0, 0, [], ""))
            continue
        a_ends, b_ends = ends([a_bytes[i] for i in a]), ends([b_bytes[i] for i in b])
        groups, links, i, k = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            i_end, k_end = a_ends[end] + 1, b_ends[end] + 1
            groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[k:k_end])))
            links.append((a[i_end - 1], b[k_end - 1]))
            i, k = i_end, k_end
        counts.update(links)
        per_text.append((len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for n_a, n_b, links, digest in per_text]


def test_equals_whole_texts(spark, tmp_path, libraries):
    """Texts are made up of characters that tokenizers treat in odd ways."""
    random.seed(5)
    signs = ["a", "Ab", "the", " the", "'s", "1", "!", " ", " ", " ", "\n", "\t", "\r\n", " ", " ", "　", "▁", "é", "日", "\U00013000", "\x00", "\x1f",
             "<|endoftext|>", "<s>", "́", "​"]
    texts = [None, "", " ", "word " * 3000, "x" * 3000, *["".join(random.choices(signs, k=random.randint(1, 25))) for _ in range(3000)]]
    rows = [(k, t, "clash", [0]) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id int, text string, groups string, links array<int>").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.token_alignments(spark, str(tmp_path)).collect()}
    assert [found[k] for k in range(len(texts))] == expected(libraries, texts)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.token_alignments(spark, str(tmp_path)).count() == 0


def test_byte_spans_inside_a_character(libraries):
    aligner = token_alignment.WordAligner(*libraries)
    line = " a\U00013000b".encode()
    a, a_ends, b, b_ends = aligner.encode_line(line)
    assert a_ends.tolist() == list(ends([aligner.a_bytes[i] for i in a]))
    assert b_ends.tolist() == list(ends([aligner.b_bytes[i] for i in b]))
