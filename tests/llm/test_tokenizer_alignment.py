import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedlake.llm.tokenizer_alignment import align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no folder of vocabularies")

BYTE_LETTERS = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_values():
    """Letters that stand for bytes in the vocabulary's file: printable ones for themselves, then from U+0100."""
    values = {chr(b): b for b in BYTE_LETTERS}
    return values | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in BYTE_LETTERS)}


def plain_groups(texts):
    """Groups of tokens between common ends of each text, by both libraries as they are."""
    a_vocabulary = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_vocabulary.encode_special_tokens = True
    b_vocabulary = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    values = byte_values()
    a_bytes = lambda i: bytes(values[c] for c in a_vocabulary.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_vocabulary.id_to_piece(i)[3:-1], 16)]) if b_vocabulary.is_byte(i) else b_vocabulary.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a = a_vocabulary.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_vocabulary.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_bytes, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            yield []
            continue
        groups, ends = [([], [])], [0, 0]
        while a or b:
            side = 0 if ends[0] <= ends[1] and a else 1
            token = (a, b)[side].pop(0)
            groups[-1][side].append(token)
            ends[side] += len((a_bytes, b_bytes)[side](token))
            if ends[0] == ends[1]:
                groups.append(([], []))
        yield groups[:-1]


@pytest.mark.parametrize("block_docs", [1 << 14, 7])
def test_documents_and_pairs_equal_plain_counts(spark, odd_docs, block_docs):
    odd = ["a<|endoftext|>b </s> <s>", "it's  ▁ low", "▁", " \n\n x", "x\u0000y \U0001f469‍\U0001f469 éé", "  ", "12½ naïve"]
    docs = odd_docs.select("doc_id", "text", "size").unionByName(
        spark.createDataFrame([(1000 + i, t, i) for i, t in enumerate(odd)], "doc_id long, text string, size int")
    )
    rows = docs.collect()
    groups = list(plain_groups([r.text for r in rows]))
    links = [[(a[-1], b[-1]) for a, b in found] for found in groups]
    count, holders = Counter(pair for found in links for pair in found), Counter(pair for found in links for pair in set(found))
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    listed = lambda found: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
    expected = [
        (
            row.doc_id,
            sum(len(a) for a, _ in found),
            sum(len(b) for _, b in found),
            len(found),
            len(pairs),
            hashlib.sha256(listed(found).encode()).hexdigest() if found else "",
            sum(count[pair] == most[pair[1]] for pair in pairs),
            sum(count[pair] for pair in pairs),
            sum(holders[pair] == 1 for pair in pairs),
        )
        for row, found, pairs in zip(rows, groups, links, strict=True)
    ]
    aligned = align_tokenizers(docs, RANKS, PIECES, block_docs)
    assert sorted(map(tuple, aligned.documents.collect()), key=str) == sorted(expected, key=str)
    assert {(r.a, r.b): (r.documents, r.links) for r in aligned.pairs.collect()} == {p: (holders[p], n) for p, n in count.items()}


def test_empty_table_gives_no_rows(odd_docs):
    aligned = align_tokenizers(odd_docs.limit(0), RANKS, PIECES)
    assert aligned.documents.count() == aligned.pairs.count() == 0
