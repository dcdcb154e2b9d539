import hashlib
import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from almanac.llm import bpe, queries
from almanac.llm.arrays import RaggedArray
from almanac.llm.bpe_vocabulary import load_vocabulary
from tests.llm.samples import DOCS_SCHEMA, generate_text
from tests.samples import collect_sorted

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0　'sa1!é漢٣😀́\0",
    "  ",
    "'ll",
    "'re",
    "l",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
texts = st.text(max_size=30) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(load_vocabulary())


def assert_encodings_match(encoder, tokenizer, batch):
    actual = encoder.encode(RaggedArray.of_bytes(pa.array(batch, pa.string())))
    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(texts, max_size=25))
def test_token_ids_match_reference_tokenizer(encoder, tokenizer, batch):
    assert_encodings_match(encoder, tokenizer, batch)


def test_encodes_long_words_and_full_vocabulary(encoder, tokenizer):
    decoded_tokens = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    long_texts = [
        "a" * 50_001,
        "=" * 5000 + " " * 5000,
        generate_text(1, 5000).replace(" ", ""),
        "".join(decoded_tokens[::7]),
    ]
    assert_encodings_match(encoder, tokenizer, long_texts + decoded_tokens)


def test_handles_unreachable_merges_and_ids_out_of_rank_order(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    byte_vocab = {
        text: token_id
        for text, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = byte_vocab | {
        "abc": 256,
        "cd": 257,
        "bc": 258,
        "ab": 259,
        "bcd": 260,
    }
    config["model"]["merges"] = [
        ["a", "b"],
        ["b", "c"],
        ["c", "d"],
        ["a", "bc"],
        ["b", "cd"],
        ["ab", "c"],
    ]
    (path := tmp_path / "small.json").write_text(json.dumps(config))
    batch = ["abc", "bcd", "abcd", "bcabcd"]
    assert_encodings_match(
        bpe.Encoder(load_vocabulary(str(path))), Tokenizer.from_file(str(path)), batch
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trips_edge_case_rows(frame):
    rows = [
        (None, None),
        (1, ""),
        (2, "a<|endoftext|> 😀"),
        (2, "a<|endoftext|> 😀"),
        (3, generate_text(1, 200_000)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(frame(f"{DOCS_SCHEMA}, token_ids string, decoded_text int", rows))
    )
    assert collect_sorted(decoded_df, "doc_id", "decoded_text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.decode(bpe.encode(frame(DOCS_SCHEMA, []))).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(frame, tokenizer):
    id_lists = [None, [], [127], [172, 253, 64], [64, None, 99_999, -1, 50256]]
    expected = [
        tokenizer.decode(
            [i for i in ids or () if i and i > 0], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    decoded_df = bpe.decode(frame("n int, token_ids array<int>", enumerate(id_lists)))
    assert collect_sorted(decoded_df, "n", "decoded_text") == list(enumerate(expected))


def test_query_digests_match_reference_tokenizer(spark, data_dir, tokenizer):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    encoded = zip(docs, tokenizer.encode_batch([text for _, text in docs]))
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256_hex(",".join(map(str, encoding.ids))),
            sha256_hex(text),
        )
        for (doc_id, text), encoding in encoded
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected
