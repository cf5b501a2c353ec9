import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casetide.llm.permutation import permute, training_slots
from casetide.llm.queries import training_shards
from casetide.llm.token_shards import (
    read_layout,
    read_sequences,
    file_order_key,
    write_token_shards,
)
from casetide.llm.tokenization import Vocabulary
from casetide.sources import filesystem
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import as_pandas, collect_sorted_rows, stopped_at


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def decode_shards(
    index_pdf: pd.DataFrame, shard_dir: str, vocabulary: Vocabulary
) -> list[str]:
    """Decode the shards and return the texts in their original, pre-shuffle order."""
    sequences = list(read_sequences(shard_dir))
    entries = index_pdf.sort_values("sequence").itertuples()
    token_ids = np.concatenate(
        [sequences[entry.slot][: entry.n_tokens] for entry in entries]
    )
    encoded_docs = np.split(
        token_ids, np.flatnonzero(token_ids == vocabulary.end_id) + 1
    )[:-1]
    return [vocabulary.encoding.decode(tokens[:-1].tolist()) for tokens in encoded_docs]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 1000, 4097])
def test_each_sequence_gets_unique_slot(size):
    for phases in (1, 3):
        assert sorted(training_slots(np.arange(size), size, "key", phases)) == list(
            range(size)
        )


def test_permutation_depends_on_key_and_preserves_phase_boundaries():
    indices = np.arange(9000)
    slots = permute(indices, 9000, "key")
    assert (permute(indices[70:80], 9000, "key") == slots[70:80]).all()
    assert abs(np.corrcoef(indices, slots)[0, 1]) < 0.05
    assert (slots == permute(indices, 9000, "other")).mean() < 0.01
    assert (training_slots(indices, 9000, "key", 3) // 3000 == indices // 3000).all()


@settings(max_examples=300)
@given(
    texts=st.lists(st.text("  \n\xa0\x1c's1a.é🙂", max_size=12), min_size=1, max_size=4)
)
def test_piecewise_encoding_matches_full_text_encoding(vocabulary, texts):
    expected = [
        [*vocabulary.encoding.encode_ordinary(text), vocabulary.end_id]
        for text in texts
    ]
    token_ids, end_offsets = vocabulary.encode(pa.array(["skipped", *texts]).slice(1))
    assert [
        tokens.tolist() for tokens in np.split(token_ids, end_offsets[:-1])
    ] == expected


def test_edge_case_rows_round_trip_after_retrying_interrupted_write(
    spark, vocabulary, tmp_path
):
    rows = [*EDGE_CASE_ROWS, (1, " " * 1_100_000 + "x"), (2, "<|endoftext|>")]
    docs_df = documents(spark, rows)
    shard_dir = str(tmp_path / "my shards")

    def write_shards():
        return write_token_shards(
            docs_df, shard_dir, vocabulary, 1000, shard_sequences=300
        )

    with stopped_at(filesystem, "write_json"):
        write_shards()
    index_pdf = as_pandas(write_shards()).sort_values("slot")
    assert decode_shards(index_pdf, shard_dir, vocabulary) == [
        text or "" for _, text in rows
    ]

    layout = read_layout(shard_dir)
    entry = index_pdf.iloc[700]
    file_sizes = [
        path.stat().st_size for path in sorted((tmp_path / "my shards").glob("*.bin"))
    ]
    assert file_sizes[:-1] == [300 * 2000] * (layout.shards - 1) and sum(
        file_sizes
    ) == 2000 * len(index_pdf)
    assert (entry.shard, entry.byte_offset) == ("shard-0000002.bin", 100 * 2000)
    assert (
        hashlib.sha256(next(read_sequences(shard_dir, 700))).hexdigest() == entry.sha256
    )
    with pytest.raises(FileExistsError):
        write_shards()


def test_packing_preserves_row_order_of_sorted_table(spark, vocabulary, tmp_path):
    rows = [(n, generate_text(n, 5 * n)) for n in range(40)]
    shard_dir = str(tmp_path / "shards")
    partitioned_df = documents(spark, rows).repartitionByRange(5, "doc_id")
    partitioned_df.sortWithinPartitions("doc_id").write.parquet(
        str(tmp_path / "sorted")
    )
    docs_df = spark.read.parquet(str(tmp_path / "sorted"))
    index_pdf = as_pandas(
        write_token_shards(
            docs_df, shard_dir, vocabulary, 64, part=file_order_key(docs_df)
        )
    )
    assert decode_shards(index_pdf, shard_dir, vocabulary) == [text for _, text in rows]
    doc_ids = np.concatenate(index_pdf.sort_values("sequence")["doc_ids"].to_list())
    assert (np.diff(doc_ids) >= 0).all() and set(doc_ids) == set(range(40))


def test_writes_all_rows_of_file_split_across_partitions(spark, vocabulary, tmp_path):
    rows = [(n, generate_text(n)) for n in range(20)]
    shard_dir = str(tmp_path / "shards")
    documents(spark, rows).write.parquet(str(tmp_path / "table"))
    docs_df = spark.read.parquet(str(tmp_path / "table")).repartition(4)
    index_pdf = as_pandas(
        write_token_shards(
            docs_df, shard_dir, vocabulary, 64, part=file_order_key(docs_df)
        )
    )
    assert sorted(decode_shards(index_pdf, shard_dir, vocabulary)) == sorted(
        text for _, text in rows
    )


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        collect_sorted_rows(
            write_token_shards(documents(spark, []), str(tmp_path), vocabulary)
        )
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []


def test_query_writes_every_document(spark, vocabulary, tiny_data, tmp_path):
    index_pdf = as_pandas(training_shards(spark, tiny_data, str(tmp_path)))
    texts = pd.read_parquet(f"{tiny_data}/documents.parquet")["text"]
    assert decode_shards(index_pdf, str(tmp_path), vocabulary) == list(texts)
