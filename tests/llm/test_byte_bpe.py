import base64
import hashlib
import os
import random
import struct
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from planlens.llm.byte_bpe import SPLIT_PATTERN, ByteBPE
from planlens.llm.jobs import RANKS_FILE, TOKENIZER_VARIABLE, bpe_digests
from tests.builders import read_rows, rows_of
from tests.llm.builders import EDGE_CASE_TEXTS, documents, make_df, get_physical_plan

pytestmark = pytest.mark.skipif(
    TOKENIZER_VARIABLE not in os.environ, reason="no vocabulary files"
)

TEXTS = st.text() | st.text("aae's l1 \n\t\x1c\x85\xa0=é字🙂", max_size=80)


@cache
def codecs(file_name: str = RANKS_FILE) -> tuple[ByteBPE, tiktoken.Encoding]:
    path = Path(os.environ[TOKENIZER_VARIABLE], file_name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBPE.from_file(path), reference


def assert_matches_tiktoken(texts: list[str], file_name: str = RANKS_FILE) -> None:
    codec, reference = codecs(file_name)
    actual = codec.encode_texts([text.encode() for text in texts]).to_pylist()
    assert actual == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("file_name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_token_ids_match_tiktoken(file_name, texts):
    assert_matches_tiktoken(texts, file_name)


def test_varied_piece_lengths_and_repeated_pairs_match_tiktoken():
    rng = random.Random(7)
    lengths = [*range(1, 70), 127, 128, 129, 255, 256, 257, 3000]
    alphabets = ["a", "ab", "etaoinsh", " ", "=-", "01", "é字"]
    pieces = [
        "".join(rng.choices(alphabet, k=n)) for alphabet in alphabets for n in lengths
    ]
    assert_matches_tiktoken(pieces)


def test_piece_in_vocabulary_encodes_to_one_token_without_merge_path():
    ranks = {bytes([value]): value for value in range(256)} | {b"abc": 300}
    assert ByteBPE(ranks).encode_texts([b"abc", b"abca"]).to_pylist() == [
        [300],
        list(b"abca"),
    ]


def test_encode_decode_round_trips_every_row(spark):
    codec, reference = codecs()
    docs = documents(spark, [*EDGE_CASE_TEXTS, "<|endoftext|>"])
    encoded_df = docs.select("doc_id", "text", codec.encode("text").alias("ids"))
    assert rows_of(encoded_df.withColumn("decoded", codec.decode("ids"))) == [
        (doc_id, text, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows_of(docs, "doc_id", "text")
    ]
    assert rows_of(documents(spark, []).select(codec.encode("text"))) == []


def test_round_trip_fails_only_for_invalid_utf8(spark):
    texts_df = spark.sql(
        "SELECT string(bytes) AS text FROM VALUES (X'61'), (X'FF'), (NULL) t(bytes)"
    )
    result_df = texts_df.select(codecs()[0].round_trip("text").alias("both")).select(
        "both.*"
    )
    assert get_physical_plan(result_df).count("bpe_round_trip(") == 1
    assert rows_of(result_df) == [
        ([], True),
        ([64], True),
        (codecs()[1].encode("\ufffd"), False),
    ]


def test_decode_skips_unknown_token_ids(spark):
    ids_df = make_df(
        spark, "ids array<long>", [(None,), ([],), ([64, None, -5, 50256, 10**9, 65],)]
    )
    assert rows_of(ids_df.select(codecs()[0].decode("ids"))) == [
        (b"",),
        (b"",),
        (b"ab",),
    ]


def test_bpe_digests_encodes_once_and_hashes_ids_and_bytes(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = codecs()[1].encode_ordinary(row["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (row["doc_id"], len(ids), *(hashlib.sha256(x).hexdigest() for x in packed))
        )
    digests_df = bpe_digests(spark, sample_dir)
    assert get_physical_plan(digests_df).count("bpe_encode(") == 1
    assert rows_of(digests_df) == sorted(expected)
