"""Test that cached per-word encoding produces the same tokens and offsets as the reference tokenizer."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from route_adherence.llm import tokenizer
from tests.llm.test_bpe import BYTE_BPE, TEXT_FRAGMENTS, WORD_BPE


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word", "byte"])
def test_encoding_matches_reference_when_cache_overflows(spark, monkeypatch, path):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 300_000)
    definition = tokenizer.broadcast_definition(spark, path)
    assert definition.value["by_word"]
    codec = tokenizer.Codec.of(definition, spans=True)
    reference = Tokenizer.from_file(path)
    rng = random.Random(0)
    for _ in range(30):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS + ["\n", " "] * 8, k=rng.randrange(9)))
            for _ in range(1000)
        ]
        ids, row_offsets, spans = codec.encode(pa.array(["left out", *texts]).slice(1))
        for text, start, stop in zip(texts, row_offsets, row_offsets[1:]):
            expected = reference.encode(text, add_special_tokens=False)
            assert ids[start:stop].tolist() == expected.ids, repr(text)
            assert (
                list(map(tuple, spans[start:stop].tolist())) == expected.offsets
            ), repr(text)


def test_ignores_truncation_and_padding_settings(spark, tmp_path):
    fixed_length_tokenizer = Tokenizer.from_file(WORD_BPE)
    fixed_length_tokenizer.enable_truncation(2)
    fixed_length_tokenizer.enable_padding(length=9)
    fixed_length_tokenizer.save(path := str(tmp_path / "limited.json"))
    assert json.loads(Path(path).read_text(encoding="utf-8"))["truncation"]
    codec = tokenizer.Codec.of(tokenizer.broadcast_definition(spark, path))
    assert codec.encode(pa.array(["a b c", ""])).splits.tolist() == [0, 3, 3]
    assert codec.encode(pa.array(["", ""])).splits.tolist() == [0, 0, 0]
