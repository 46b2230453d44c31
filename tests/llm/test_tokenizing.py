"""SentencePiece encoding and packing against the libraries themselves."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from starlathe.llm import packing, sentencepiece_codec

# Made-up scraps that are hard to tokenise: odd white space, ligatures, accents and special marks.
SCRAPS = ["a", "b", "the", " ", "  ", "\n", "\t", "　", "\x1c", "!", "'s", "é", "中文", "▁", "😀", "12", "\xa0",
          "<|endoftext|>", "ä", "̈", "\x00", "ﬁ", "Ａ", "①", "​", "½"]


def scrap_texts(count: int) -> list[str]:
    choice = random.Random(3)
    return ["".join(choice.choices(SCRAPS, k=choice.randint(1, 14))) for _ in range(count)]


def models(tokenizer_dir: str) -> dict[str, bytes]:
    """The given model, and copies that normalise characters and white space."""
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as file:
        plain = file.read()
    rules = sentencepiece_model_pb2.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    out = {"plain": plain}
    for squeeze in (True, False):
        model = sentencepiece_model_pb2.ModelProto.FromString(plain)
        model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = squeeze
        out[f"squeeze={squeeze}"] = model.SerializeToString()
    return out


@pytest.mark.parametrize("name", ["plain", "squeeze=True", "squeeze=False"])
def test_ids_and_spans_equal_the_library(tokenizer_dir, name):
    model = models(tokenizer_dir)[name]
    codec, library = sentencepiece_codec.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in scrap_texts(1500):
        ids, ends = codec.encode(text)
        pieces = library.encode(text.encode(), return_type="proto").pieces
        assert ids.tolist() == library.encode(text), repr(text)
        # The library gives all bytes of a character to the last of its byte pieces.
        assert all(end == p.end for end, p in zip(ends, pieces) if not p.piece.startswith("<0x")), repr(text)


def test_encode_and_decode_a_table(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = ["Plain words, twice. Plain words, twice.", "", None, "x" * 50_000, "a b " * 20_000, *scrap_texts(30)]
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = sentencepiece_codec.decode(sentencepiece_codec.encode(documents(texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "")
        assert row.ids == want and row.decoded == (library.decode(want) if want else "")
        assert (row.ends or [0])[-1] == len((texts[row.doc_id] or "").encode())
    assert sentencepiece_codec.encode(documents([]), path).count() == 0


def test_packing_is_a_gapless_stream_of_the_library_ids(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = ["one two", None, "", "long text " * 3000, *scrap_texts(200)]
    library = Tokenizer.from_file(path)
    pieces = packing.pack(documents(texts), path, length=64).collect()
    pieces.sort(key=lambda p: (p.sequence_id, p.offset))
    place, found = 0, {i: [] for i in range(len(texts))}
    for p in pieces:
        assert p.sequence_id * 64 + p.offset == place and p.offset + p.length <= 64
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and p.start == len(found[p.doc_id])
        found[p.doc_id] += ids
        place += p.length
    for i, text in enumerate(texts):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(p.doc_tokens == len(found[p.doc_id]) for p in pieces)
    assert packing.pack(documents([]), path).count() == 0
