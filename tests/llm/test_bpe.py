"""Test that chunked BPE encoding with tree merging produces the same tokens as unchunked encoding."""

import hashlib
import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from route_adherence.llm import bpe
from route_adherence.llm.queries import bpe_round_trip
from route_adherence.llm.tokenizer import tokenizer_path
from tests.llm.corpus import documents, table
from tests.support import bag, make_df

WORD_BPE = tokenizer_path("word_bpe_49k.json")
BYTE_BPE = tokenizer_path("byte_bpe_50k.json")

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "\x00",
        "\x1c",
        "'",
        "'s",
        "'ll",
        "'T",
        "!",
        "...",
        "1",
    ],
    *[
        "a",
        "the",
        "ing",
        "Σ",
        "İ",
        "ß",
        "e",
        "́",
        "̣",
        "ͅ",
        "ᄀ",
        "ᅡ",
        "ᆨ",
        "中",
        "😀",
        "‍",
        "ཱི",
    ],
    *[",", ".", "\r\n", "Z", "@", "["],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
        "<|ENDOFTEXT|>",
        "̸",
        "=",
        "Å",
        "क़",
    ],
]


def edge_case_texts():
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "a" * 5001,
        "ab" * 3000,
        "!" * 4097,
        "'s" * 900,
        "7" * 1500,
        "<|endoftext|>" * 300,
    ]
    texts += [
        "x" + " " * 3000 + "y",
        "\n" * 2001,
        "a" + "̖" * 700 + "́b" * 200,
        "中文😀" * 700,
    ]
    texts += ["".join(rng.choices("etaoinshr", k=6000))]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1500))) for _ in range(25)
    ]
    runs = [
        [rng.choice(TEXT_FRAGMENTS) * rng.choice([1, 2, 3, 150]) for _ in range(40)]
        for _ in range(25)
    ]
    return texts + ["".join(parts) for parts in runs]


def tokenize_unchunked(path, texts):
    tokenizer = Tokenizer.from_file(path)
    ids_per_text = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in ids_per_text
    ]


@pytest.mark.parametrize("leaf_chars", [37, 700, 10**6])
@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE], ids=["word", "byte"])
def test_chunked_encoding_matches_unchunked(spark, path, leaf_chars):
    texts = edge_case_texts()
    rows = bpe.encode(
        documents(spark, texts), path, leaf_chars=leaf_chars, decoded=True
    ).collect()
    assert [(row.ids, row.decoded) for row in sorted(rows)] == tokenize_unchunked(
        path, texts
    )


def test_chunked_encoding_without_pre_tokenizer_splits(spark, tmp_path):
    config = json.loads(Path(BYTE_BPE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    path = tmp_path / "unsplit.json"
    path.write_text(json.dumps(config), encoding="utf-8")
    texts = edge_case_texts()
    rows = bpe.encode(
        documents(spark, texts), str(path), leaf_chars=500, decoded=True
    ).collect()
    assert [(row.ids, row.decoded) for row in sorted(rows)] == tokenize_unchunked(
        str(path), texts
    )


def test_sample_corpus_round_trip_matches_reference(spark, sample_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = table(sample_dir, "documents")
    expected = [
        (doc["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc, (ids, text) in zip(
            docs, tokenize_unchunked(WORD_BPE, [doc["text"] for doc in docs])
        )
    ]
    assert bag(bpe_round_trip(spark, sample_dir)) == bag(expected)


def test_byte_level_round_trip_preserves_text_duplicates_and_null_ids(spark):
    long_text = "Uma frase comprida, 😀 repetida.\n" * 20_000
    rows = [
        (1, long_text),
        (1, long_text),
        (1, long_text + "x"),
        (None, long_text),
        (2, "short"),
        (2, "short"),
        (None, ""),
    ]
    assert bag(
        bpe.decode(bpe.encode(documents(spark, rows).coalesce(2), BYTE_BPE), BYTE_BPE)
    ) == bag(rows)


def test_decoding_skips_null_and_unknown_ids(spark):
    tokens_df = make_df(
        spark,
        [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])],
        "doc_id long, ids array<int>",
    )
    assert bag(bpe.decode(tokens_df, WORD_BPE)) == bag(
        [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")]
    )


def test_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []), WORD_BPE), WORD_BPE).count() == 0
