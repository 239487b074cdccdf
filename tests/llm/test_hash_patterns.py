"""Long words of a regular pattern, made up so that sums of powers modulo 2**64 would be equal."""

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetpulse.llm import near_duplicates, text_arrays, token_store


def pattern(letters: str) -> str:
    """1024 letters: each half is the first half with both letters swapped."""
    word, other = letters[0], letters[1]
    for _ in range(10):
        word, other = word + other, other + word
    return word


ONE, OTHER = pattern("ab"), pattern("ba")


def test_words_keep_their_own_token_ids():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [f"{ONE} x", f"{OTHER} x", "Ɓɑ Ʉ ȺB İ", "It's  we'll\tnow", ""]
    found = token_store.WordEncoder(library).encode(texts)
    assert [f.tolist() for f in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_texts_keep_their_own_shingles(spark):
    assert ONE != OTHER
    sets = list(text_arrays.shingle_sets(pa.array([ONE, OTHER, ONE.upper()]), 5))
    assert sets[0][0] != sets[1][0]
    assert sets[0][0] == sets[2][0]
    found = near_duplicates.near_duplicates(spark.createDataFrame([(1, ONE), (2, OTHER), (3, ONE)], "doc_id long, text string"), similarity=0.8)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 2, 3: 1}


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    data = np.frombuffer(b"word other word " * 50, dtype=np.uint8)
    starts, ends, _ = text_arrays.word_bounds(data, np.array([0, len(data)]), text_arrays.NOT_SPACE)
    found = text_arrays.word_hashes(data, starts, ends)
    assert len(set(found.tolist())) == 2
    monkeypatch.setattr(text_arrays, "REDUCED_BYTES", 7)
    assert (text_arrays.word_hashes(data, starts, ends) == found).all()
