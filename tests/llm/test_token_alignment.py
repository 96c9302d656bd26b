"""Alignment of two tokenizers against a brute-force version.  All texts are made up."""

import collections
import hashlib
import os

import numpy as np
import pytest

from lineweave.llm import token_alignment

TEXTS = [
    "Hello there, general reader.",
    "hello hello  hello\n\n\tthere",
    None,
    "",
    " ",
    "▁ is read as a space",
    "<|endoftext|> and <s> are plain text, <0x41> too",
    "naïve café — 北京 🙂🙂 é",
    "\x00 odd \x7f bytes �",
    "word " * 700,
    "a" * 5000 + " 12345678901234567890",
    "Hello there, general reader.",
]


@pytest.fixture(scope="module")
def expected():
    """Counts from the libraries' own encoders and plain loops over byte offsets."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks = {i: token for token, i in token_alignment.read_tokenizers(folder).ranks.items()}
    pieces = lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], collections.Counter()
    for text in TEXTS:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        if text and not b"".join(ranks[i] for i in a) == b"".join(map(pieces, b)) == (" " + text).encode():
            a, b = [], []
        ends = [set(np.cumsum([len(x) for x in side]).tolist()) for side in ([ranks[i] for i in a], [pieces(i) for i in b])]
        cuts = sorted(ends[0] & ends[1])
        groups, links = [], []
        for low, high in zip([0, *cuts][:-1], cuts, strict=True):
            group = []
            for ids, names in ((a, ranks.get), (b, pieces)):
                at, inside = 0, []
                for i in ids:
                    at += len(names(i))
                    if low < at <= high:
                        inside.append(i)
                group.append(inside)
            groups.append("|".join(",".join(map(str, side)) for side in group))
            links.append((group[0][-1], group[1][-1]))
        counts.update(links)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), sha) for a, b, g, links, sha in found]


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_alignment_matches_brute_force(spark, expected, monkeypatch, common):
    """However many pairs the tasks hold, and with repeated and missing ids and clashing columns."""
    found = token_alignment.common_rows
    monkeypatch.setattr(token_alignment, "common_rows", lambda table, by: found(table, by, common))
    ids = [1, *range(1, len(TEXTS) - 1), None]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in zip(ids, TEXTS, strict=True)], "doc_id long, text string, row int, pairs string").repartition(3)
    rows = token_alignment.align_documents(docs, token_alignment.read_tokenizers()).collect()
    assert collections.Counter(tuple(r) for r in rows) == collections.Counter((i, *e) for i, e in zip(ids, expected, strict=True))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, token_alignment.read_tokenizers()).count() == 0


def test_links_of_bytes_and_groups():
    """Tokens of 2, 3, 1 and of 1, 4, 1 bytes: one group of two tokens each, then one of one."""
    left, right = np.array([2, 3, 1]), np.array([1, 4, 1])
    links = {by: [tuple(map(int, x)) for x in zip(*token_alignment.linked(left, right, by), strict=True)] for by in ("bytes", "ends", "groups")}
    assert links == {
        "bytes": [(0, 0, 1), (0, 1, 1), (1, 1, 3), (2, 2, 1)],
        "ends": [(1, 1, 1), (2, 2, 1)],
        "groups": [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 1), (2, 2, 1)],
    }


def test_links_are_listed_by_position(spark):
    docs = spark.createDataFrame([(1, "Hello there", 0), (2, None, 0)], "doc_id long, text string, links int")
    rows = {r.doc_id: r for r in token_alignment.link_tokens(docs, token_alignment.read_tokenizers(), "bytes").collect()}
    assert rows[2].left_ids == rows[2].right_ids == rows[2].links == []
    assert sum(value for _, _, value in rows[1].links) == len(" Hello there")
