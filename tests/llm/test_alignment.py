"""Token alignment against a plain version, on small texts made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from regioncast.llm import alignment

TEXTS = ["The worth of words", "The worth of words", "", None, " ", "a", "Été à Paris,  deux\n\tlignes 42!", "low ▁ line mark is lost", "<|endoftext|> <s> </s>",
         "日本語 and emoji 🙂", "word " * 3000, "\x00 zero ﻿ mark", "fi ﬁ ligature"]


def _plain(texts):
    """(n_a, n_b, linked pairs, digest) of each text, from the two libraries and sets of range ends."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    out = []
    for text in texts:
        whole = f" {text or ''}"
        found = one.encode(whole, add_special_tokens=False)
        a, b = found.ids, two.encode(text or "")
        # A character cut into several tokens gives them all its own range, so the byte ends come from the tokens' letters.
        a_ends = np.cumsum([len(token) for token in found.tokens]).tolist()
        pieces = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, two.id_to_piece(i)) for i in b)]
        if not text or b"".join(pieces) != whole.encode():
            out.append((0, 0, [], ""))
            continue
        b_ends = np.cumsum([len(p) for p in pieces]).tolist()
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            p, q = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            links.append((a[p - 1], b[q - 1]))
            i, j = p, q
        out.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_pairs", [1 << 21, 7])
def test_alignment_matches_a_plain_version(spark, block_pairs):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, n_best string")
    aligned = alignment.align_tokens(docs, alignment.default_tokenizers())
    found = alignment.score_links(aligned, alignment.pair_counts(aligned), block_pairs).collect()
    expected = _plain(TEXTS)
    counts = Counter(link for _, _, links, _ in expected for link in links)
    most: dict = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    assert len(found) == len(TEXTS)
    for r in found:
        n_a, n_b, links, digest = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == (n_a, n_b, len(links), digest), TEXTS[r.doc_id]
        assert list(zip(r.a_ids, r.b_ids, strict=True)) == links
        assert (r.n_best, r.count_sum) == (sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))


def test_pieces_hold_equal_work_and_lose_no_common_end():
    rng = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(rng.integers(1, 80, rng.integers(0, 50))) for _ in range(2))
        work = int(rng.integers(1, 12))
        at_a, at_b = alignment.cut_merge(a, b, work)
        sizes = np.diff(at_a) + np.diff(at_b)
        assert (sizes[:-1] == work).all() and sizes.sum() == len(a) + len(b)
        i, j = alignment.common_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_no_documents_give_no_rows(spark):
    aligned = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), alignment.default_tokenizers())
    assert alignment.score_links(aligned, alignment.pair_counts(aligned)).count() == 0
