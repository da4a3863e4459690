"""Token alignment against all pairs of tokens of whole texts, on small rows made for the test."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import token_alignment
from shelfline.llm.token_alignment import Aligner
from shelfline.llm.tokens import tokenizer_file

SCHEMA = "text string, doc_id long, links string, copies string"
PIECES = ["a", "Bee", "é", "'s", " ", "  ", "\n", "\t", "12", "...", "ß", "α", "́", "　", "▁", "<s>", "<0x0A>"]
PIECES += ["<|endoftext|>", "😀", "word", " the", "\r\n", "\x00", "ﬁ", "中文", "<unk>"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), cache_words=30)


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def plain_alignment(aligner: Aligner, text: str | None) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Ids of both, groups as text, and links, from the whole text and all pairs of its tokens."""
    a = aligner.encoder.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
    b = aligner.pieces.encode(text or "")
    bytes_a, bytes_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], "", []
    span_a, span_b = spans(bytes_a), spans(bytes_b)
    links = [(i, j) for i, (s, e) in zip(a, span_a) for j, (t, f) in zip(b, span_b) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in span_a} & {e for _, e in span_b}):
        own = [[str(i) for i, (s, e) in zip(ids, span) if start <= s < end] for ids, span in ((a, span_a), (b, span_b))]
        groups.append("|".join(",".join(ids) for ids in own))
        start = end
    return a, b, ";".join(groups), links


@settings(max_examples=500, deadline=None)
@given(text=st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_alignment_by_words_equals_that_of_the_whole_text(aligner, text):
    texts = [text, text[::-1], None, text[:5]]
    for one, (n_a, n_b, n_groups, n_links, found, _) in zip(texts, aligner.align_all(texts), strict=True):
        a, b, groups, links = plain_alignment(aligner, one)
        assert (n_a, n_b, n_links, found) == (len(a), len(b), len(links), groups)
        assert n_groups == (groups.count(";") + 1 if groups else 0)


def test_measures_equal_a_plain_count(spark, aligner):
    rnd = random.Random(2)
    texts = [None, "", "one", "▁", "x" * 5000, *["same text here"] * 30]
    texts += [" ".join(rnd.choices(["Net", "l'eau", "über", "12", "unbelievable", "\n"], k=rnd.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame([(text, i, "x", "y") for i, text in enumerate(texts)], SCHEMA)
    plain = [plain_alignment(aligner, text) for text in texts]
    counts = collections.Counter(link for *_, links in plain for link in links)
    most = collections.Counter()
    for (_, b), number in counts.items():
        most[b] = max(most[b], number)
    expected = {
        i: (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[k] == most[k[1]] for k in links),
            sum(counts[k] for k in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(plain)
    }
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    for usual_share in (token_alignment.USUAL_SHARE, 20):
        got = token_alignment.token_alignment(docs, *files, usual_share=usual_share).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert token_alignment.token_alignment(docs.limit(0), *files).count() == 0
