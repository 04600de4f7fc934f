import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadledger.llm import ragged, tokenizing
from loadledger.llm.huffman import EncodedBatch, HuffmanCode, code_lengths
from loadledger.llm.queries import OUTPUT_TOKENIZER, token_file_index
from loadledger.llm.tables import read_corpus
from loadledger.llm.token_files import read_token_files, write_token_files
from loadledger.llm.tokenizing import Encoder, load_tokenizer, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    with_extra_columns,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = load_tokenizer(read_tokenizer(OUTPUT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 5, 13, 40])
    all_lengths = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        counts @ lengths
        for lengths in all_lengths
        if sum(2.0**-length for length in lengths) <= 1
    )
    lengths = code_lengths(counts, max_bits)
    assert (
        counts @ lengths == min_cost
        and lengths.max() <= max_bits
        and sum(0.5**lengths) == 1
    )


def test_codes_are_canonical_and_lists_are_byte_aligned():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2]), block_ids=2)
    encoded = code.encode(np.array([1, 4, 0, 3, 4]), np.array([0, 4, 4, 5]))
    assert encoded.content.tolist() == [0b0_10_110_11, 0b1_0000000, 0b10_000000]
    assert (encoded.offsets.tolist(), encoded.checkpoints.tolist()) == (
        [0, 2, 2, 3],
        [0, 3, 0],
    )


@pytest.mark.parametrize(
    "n_ids, max_bits", [(1, 8), (2, 1), (256, 8), (3000, 12), (3000, 24)]
)
def test_lists_and_single_blocks_round_trip(n_ids, max_bits):
    ids = np.random.default_rng(1).integers(0, n_ids, 5000)
    code = HuffmanCode(
        code_lengths(2 ** (np.arange(n_ids) % 40), max_bits), block_ids=64
    )
    offsets = np.array([0, 1000, 1000, 1001, 1065, 5000])
    encoded = code.encode(ids, offsets)
    assert np.array_equal(code.decode(encoded, offsets), ids)
    third_block = EncodedBatch(
        encoded.content, encoded.offsets[:2], encoded.checkpoints[2:3]
    )
    assert np.array_equal(code.decode(third_block, np.array([0, 64])), ids[128:192])


def test_rejects_unencodable_input():
    with pytest.raises(ValueError, match="cannot be coded"):
        code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="id 1 has no code"):
        HuffmanCode(np.array([1, 0, 1]), 4).encode(np.array([0, 1]), np.array([0, 2]))


@pytest.mark.parametrize("file", [OUTPUT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    definition = read_tokenizer(file)
    parts = [
        *"   \n\t\x1c\x85  　᠎'.1éàя日",
        "'s",
        "'ll",
        "the",
        "\nA",
        "\r\n",
        "×",
        "ª",
        "<|endoftext|>",
        "<|",
    ]
    encoder = Encoder(definition)
    tokenizer = load_tokenizer(definition)
    for _ in range(8):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)),
        ]
        actual = ragged.to_lists(*encoder.encode(pa.array(texts))).to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    assert ragged.to_lists(*encoder.encode(pa.array([""]))).to_pylist() == [[]]


def test_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path, ids_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 300_000),
        *(random_text(rng, 300) for _ in range(200)),
    ]
    rows = [
        *zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts),
        (5, "twice"),
        (5, "twice"),
        (None, "last"),
    ]
    docs = with_extra_columns(
        make_df(spark, "doc_id BIGINT, text STRING", rows), "start", "ids"
    ).repartition(3)
    write_token_files(docs, str(tmp_path), OUTPUT_TOKENIZER, file_ids=30_000)

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = ids_of(text)
        expected.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        )
        start += len(ids)
    assert (
        read_token_files(spark, str(tmp_path)).toArrow().sort_by("start").to_pylist()
        == expected
    )
    tables = [
        pq.read_table(file)
        for file in sorted((tmp_path / "documents").glob("*.parquet"))
    ]
    stored = pa.concat_tables(tables)
    assert len(tables) > 2 and stored["start"].to_pylist() == [
        row["start"] for row in expected
    ]
    assert sum(map(len, stored["bits"].to_pylist())) < start
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), OUTPUT_TOKENIZER)


def test_duplicate_and_null_ids_are_split_across_files_in_deterministic_order(
    spark, tmp_path, ids_of
):
    rng = random.Random(3)
    rows = [
        *[(7, "a hot text " * 5)] * 300,
        (2**63 - 1, "last id"),
        *((None, random_text(rng, 9)) for _ in range(300)),
    ]
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows)
    outputs = []
    for n_partitions in (1, 3):
        output_dir = tmp_path / str(n_partitions)
        write_token_files(
            docs.repartition(n_partitions),
            str(output_dir),
            OUTPUT_TOKENIZER,
            file_ids=1000,
        )
        tokens_per_file = [
            sum(pq.read_table(file)["n_tokens"].to_pylist())
            for file in output_dir.glob("documents/*.parquet")
        ]
        assert max(tokens_per_file) <= 1500
        outputs.append(
            read_token_files(spark, str(output_dir))
            .toArrow()
            .sort_by("start")
            .to_pydict()
        )
    assert outputs[0] == outputs[1] and outputs[0]["doc_id"] == [
        doc_id for doc_id, _ in rows
    ]
    assert sorted(outputs[0]["ids"]) == sorted(ids_of(text) for _, text in rows)
    assert outputs[0]["start"] == [
        0,
        *itertools.accumulate(outputs[0]["n_tokens"][:-1]),
    ]


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), OUTPUT_TOKENIZER)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_file_index_matches_reference_tokenizer(spark, sample_dir, ids_of):
    actual = collect_by_id(token_file_index(spark, sample_dir))
    start = 0
    for doc_id, doc in sorted(
        collect_by_id(read_corpus(spark, sample_dir, "documents")).items()
    ):
        ids = np.array(ids_of(doc["text"]), "<u4")
        expected = {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        assert actual.pop(doc_id) == expected
        start += len(ids)
    assert not actual
