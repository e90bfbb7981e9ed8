"""Test encoding, packing and the token store against the tokenizers library and brute force."""

import json
import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.comparison import sorted_rows
from tests.llm.corpus import documents, edge_case_rows, prose, with_conflicting_columns
from tests.shops import read_table
from tillbook.llm import queries, tokens
from tillbook.llm.packing import (
    tokenize_and_split,
    fill_bins,
    find_best_fit_subset,
    pack_pieces,
    build_sequences,
)
from tillbook.llm.token_store import read_token_store, write_token_store
from tillbook.llm.tokens import Encoder, load_tokenizer_definition

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
FRAGMENTS = [*" \n\t\r.,!?:'<1aS", "  ", "é", "́", " ", " ", "　", "中", "Σ", "İ"]
FRAGMENTS += [
    "'s",
    "word",
    " The",
    ".\n",
    "<|endoftext|>",
    "<|startoftext|>",
    "\U0001f600",
    "\x1c",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(load_tokenizer_definition(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(load_tokenizer_definition(name), 7)


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, end_id]


def serialize_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous_packing(packed: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = encoder(name).encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text, 7) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 100)
    for text in prose(1, 300), prose(2, 300), prose(1, 300):
        assert encoder(BYTES).encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(BYTES, text, 7)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(load_tokenizer_definition(BYTES))
    definition = json.dumps(
        definition | {"normalizer": {"type": "Prepend", "prepend": "#"}}
    )
    ids, _ = Encoder(definition, 7).encode(pa.array(["one two"]))
    assert ids.tolist() == reference_token_ids(BYTES, "#one two", 7)


@settings(deadline=None, database=None, derandomize=True)
@given(items=st.lists(st.integers(1, 40), max_size=9), room=st.integers(0, 100))
def test_best_fit_subset_matches_brute_force(items, room):
    best_subset = find_best_fit_subset(Counter(items), sorted(set(items)), room)
    sums = {
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    }
    assert Counter(best_subset) <= Counter(items)
    assert sum(best_subset) == max(total for total in sums if total <= room)


def test_fill_bins_uses_fewer_bins_than_best_fit_decreasing():
    assert list(map(sorted, fill_bins(Counter([5, 4, 3, 3, 3, 2]), 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_sample_is_packed_losslessly_into_fewest_sequences(spark, sample_dir):
    expected = []
    for row in read_table(sample_dir, "documents"):
        ids = reference_token_ids(WORDS, row["text"], 1)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(serialize_ids(chunk)),
                )
            )
    packed = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted_rows(piece[:5] for piece in packed) == sorted(expected)
    assert assert_contiguous_packing(packed, 4096) == math.ceil(
        sum(piece.length for piece in packed) / 4096
    )


def test_packing_overhead_is_at_most_one_sequence_per_shard_with_skewed_lengths(spark):
    lengths = random.Random(1).choices(range(1, 60), k=2000) + [17] * 1000
    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    packed = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=128, pieces_per_shard=500
    ).collect()
    assert Counter(piece.length for piece in packed) == Counter(lengths)
    assert {piece.number for piece in packed} == {"own number"}
    assert assert_contiguous_packing(packed, 128) <= sum(lengths) / 128 + 6


def test_sequences_preserve_all_token_ids_for_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    pieces_df = tokenize_and_split(
        docs_df, load_tokenizer_definition(WORDS), end_id=1, capacity=512
    )
    actual = Counter()
    for row in build_sequences(pack_pieces(pieces_df, capacity=512)).collect():
        ends = [*row.offsets[1:], len(row.ids) // 4]
        assert ends[-1] <= 512
        for doc_id, start, end in zip(row.doc_ids, row.offsets, ends):
            actual[doc_id, bytes(row.ids[4 * start : 4 * end])] += 1
    assert actual == Counter(
        (doc_id, serialize_ids(ids[start : start + 512]))
        for doc_id, ids in (
            (doc_id, reference_token_ids(WORDS, text, 1))
            for doc_id, text in edge_case_rows()
        )
        for start in range(0, len(ids), 512)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_raises_on_invalid_piece_length(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        pack_pieces(
            spark.createDataFrame([(length,)], "length long"), capacity=10
        ).collect()


def test_packing_and_token_store_handle_empty_table(spark, tmp_path):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []
    write_token_store(
        documents(spark, []), str(tmp_path), load_tokenizer_definition(BYTES), end_id=0
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def sample_store(spark, sample_dir, tmp_path_factory):
    """Return the sample's store directory, the rows read back, and expected IDs by document."""
    store_dir = tmp_path_factory.mktemp("token store")
    rows = sorted(read_table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(BYTES, row["text"], 0) for row in rows
    }
    return (
        store_dir,
        sorted_rows(queries.stored_tokens(spark, sample_dir, str(store_dir))),
        ids_by_doc,
    )


def test_token_store_round_trips_sample(sample_store):
    _, stored_rows, ids_by_doc = sample_store
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert stored_rows == [
        (doc_id, start, len(token_ids), zlib.crc32(serialize_ids(token_ids)))
        for (doc_id, token_ids), start in zip(ids_by_doc.items(), starts)
    ]


def test_shards_are_standard_zstd_in_doc_id_order_and_dictionary_reduces_size(
    sample_store,
):
    store_dir, _, ids_by_doc = sample_store
    shards = [path.read_bytes() for path in sorted(store_dir.glob("shards/*.zst"))]
    dictionary = zstandard.ZstdCompressionDict(
        (store_dir / "dictionary.zdict").read_bytes()
    )
    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj(
        read_across_frames=True
    )
    arrays = [np.array(token_ids, "<u2").tobytes() for token_ids in ids_by_doc.values()]
    assert len(shards) > 1 and dictionary.dict_id()
    assert decompressor.decompress(b"".join(shards)) == b"".join(arrays)
    assert sum(map(len, shards)) < 0.9 * sum(
        len(zstandard.compress(array)) for array in arrays
    )


def test_reads_selected_documents_via_index(spark, sample_store):
    store_dir, _, ids_by_doc = sample_store
    tokens_df = read_token_store(spark, str(store_dir), "doc_id IN (3, 4, 700)").select(
        "doc_id", "ids"
    )
    assert sorted_rows(tokens_df) == [
        (doc_id, serialize_ids(ids_by_doc[doc_id])) for doc_id in (3, 4, 700)
    ]


def test_token_store_round_trips_edge_cases_and_rejects_overwrite_or_wrong_dictionary(
    spark, tmp_path
):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    tokenizer = load_tokenizer_definition(BYTES)
    write_token_store(docs_df, str(tmp_path), tokenizer, end_id=70_000)
    # Simulate a partial shard left by a task that failed mid-write.
    (tmp_path / "shards" / "0000000-lost.zst").write_bytes(b"half a frame")
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert [(row.doc_id,) for row in stored_rows] == sorted_rows(
        row[:1] for row in edge_case_rows()
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == Counter(
        (doc_id, serialize_ids(reference_token_ids(BYTES, text, 70_000)))
        for doc_id, text in edge_case_rows()
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer, end_id=0)
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))
