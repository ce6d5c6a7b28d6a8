import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from playtally.llm.queries import stored_token_ids
from playtally.llm.token_store import read_token_store, write_token_store
from playtally.llm.tokens import Encoder, read_tokenizer, tokenizer_file
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows

SNIPPETS = st.sampled_from(
    [
        " ",
        "\n",
        "\xa0",
        "^",
        "'s",
        "́",
        "<|endoftext|>",
        "Word",
        "ΟΣ",
        ",",
        ".",
        "İ",
        "42",
        "J̌",
    ]
)


@cache
def load_encoder_and_reference(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(read_tokenizer(tokenizer_file(name))), Tokenizer.from_file(
        tokenizer_file(name)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.none() | st.lists(SNIPPETS | st.text(max_size=3), max_size=12).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = load_encoder_and_reference(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_token_store_round_trips_edge_case_rows_in_order(spark, tmp_path, plain_ids):
    texts = [generate_text(1, 100_000), "twice", "twice", *EDGE_CASE_TEXTS]
    doc_ids = [None, -5, -5, *range(2**62, 2**62 + len(EDGE_CASE_TEXTS))]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids)).repartition(3)
    write_token_store(
        docs, str(tmp_path), tokenizer_file(), end_id=2, shard_bytes=100_000
    )
    encoded = list(map(plain_ids, texts))
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            encoded,
        )
    )
    assert (
        collect_rows(read_token_store(spark, str(tmp_path)).orderBy("start"))
        == expected
    )


def test_orc_files_are_sorted_striped_and_indexed(spark, tmp_path, plain_ids):
    docs = (
        spark.range(24_000)
        .selectExpr("2 * id AS doc_id", "repeat(md5(string(id)), 2) AS text")
        .repartition(4)
    )
    write_token_store(
        docs,
        str(tmp_path),
        tokenizer_file(),
        2,
        shard_bytes=800_000,
        stripe_bytes=2**16,
    )
    paths = sorted(Path(tmp_path, "ids").glob("*.orc"))
    files = list(map(orc.ORCFile, paths))
    assert len(files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in files
    )
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(0, 48_000, 2))

    apache = spark._jvm.org.apache
    reader = apache.orc.OrcFile.createReader(
        apache.hadoop.fs.Path(str(paths[0])),
        apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration()),
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert "BLOOM_FILTER" in footer and "ROW_INDEX" in footer and "DIRECT_V2" in footer

    filtered_df = read_token_store(spark, str(tmp_path)).filter("doc_id = 30002")
    assert "EqualTo(doc_id,30002)" in get_query_plan(filtered_df)
    assert filtered_df.first().ids == plain_ids(
        docs.filter("doc_id = 30002").first().text
    )


def test_token_store_round_trips_empty_table(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_token_ids_query_matches_reference(spark, crawl, plain_ids):
    docs = sorted(
        collect_rows(read_table(spark, crawl, "documents").select("doc_id", "text"))
    )
    encoded = [np.array(plain_ids(text), "<u4") for _, text in docs]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc[0], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(docs, offsets, encoded)
    ]
    assert_same_rows(stored_token_ids(spark, crawl), expected)
