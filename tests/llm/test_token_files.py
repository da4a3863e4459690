"""Round trips through token files, on small rows made for the test."""

from __future__ import annotations

import random
import re
import unicodedata
import zlib

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfline.llm import token_files
from shelfline.llm.tokens import PLAIN, TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, part string, first string"
PIECES = ["a", "Bee", "é", "'", "s", "'s", "re", " ", "  ", "\n", "\n\n", "\t", "1", "23", ".", "...", "ß", "α", "́"]
PIECES += ["\x1c", "　", "<|endoftext|>", "😀", "_", "×", "İ", "ſ", "\u0307", "Ll", "²", "ª", "中"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_cached_runs_give_the_ids_of_the_library(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        if name not in ENCODERS:
            ENCODERS[name] = TextEncoder(tokenizer_file(name), cache_runs=20, part_chars=6)
        encoder = ENCODERS[name]
        assert encoder.cuts
        assert list(encoder.encode_all([text, None])) == [encoder.library_ids(text), b""]


def test_plain_characters_are_classed_as_by_the_library():
    for char in filter(PLAIN.fullmatch, map(chr, range(0x10000))):
        kind = regex.match(r"(\p{L})|(\p{N})|(\s)|.", char).lastindex
        assert re.match(r"([^\W\d_])|(\d)|(\s)|.", char).lastindex == kind, hex(ord(char))
        assert unicodedata.normalize("NFC", char) == char and len(char.lower()) == 1


ENCODERS: dict[str, TextEncoder] = {}


def test_files_give_back_every_document(spark, scratch):
    rnd = random.Random(3)
    texts = [None, "", " \n", "one", "many words " * 5000]
    texts += [" ".join(rnd.choices(["Net", "l'eau", "über", "12"], k=rnd.randrange(300))) for _ in range(60)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rnd.sample(rows, len(rows))], SCHEMA)
    path = tokenizer_file("word_bpe_49k.json")
    index = token_files.write_token_files(docs, scratch, path, length=16)
    got = {r.doc_id: r for r in token_files.token_checksums(index, scratch).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], dtype="<u4") for i, t in rows}
    for i in sorted(ids):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])
    places = {r.doc_id: r for r in index.collect()}
    for part in {r.part for r in places.values()}:
        file = token_files.TokenFile(scratch, part)
        inside = np.concatenate([ids[i] for i in sorted(ids) if places[i].part == part])
        for number in range(-(-len(inside) // 16)):
            sequence, mask = file.sequence(number)
            real = inside[16 * number : 16 * number + 16]
            assert sequence.tolist() == real.tolist() + [0] * (16 - len(real))
            assert mask.to_pylist() == [True] * len(real) + [False] * (16 - len(real))
            assert not sequence.flags.owndata


def test_repeated_rows_and_empty_table(spark, scratch):
    docs = spark.createDataFrame([(4, "same", "x", "y")] * 3, SCHEMA)
    path = tokenizer_file("word_bpe_49k.json")
    index = token_files.write_token_files(docs, f"{scratch}/a", path)
    assert sorted(r.start for r in token_files.token_checksums(index, f"{scratch}/a").collect()) == [0, 2, 4]
    assert token_files.write_token_files(docs.limit(0), f"{scratch}/b", path).count() == 0
