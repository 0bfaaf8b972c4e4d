"""Tests for sequence packing: every document token appears exactly once in the packed sequences."""

import multiprocessing
import os
import random
import string
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from flightlake.llm.packing import assemble_sequences, pack_documents
from flightlake.llm.tokenizing import BatchTokenizer, default_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, table

FRAGMENTS = [
    *"aZ1.'_ \n\t\r\x0b\x1c\x85\xa0\u2003\u3000é数🙂\u0301",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]

DOCUMENTS = [
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(40)),
    (50, generate_text(1, 20_000)),
    *EDGE_CASE_ROWS,
]


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def megabytes_after_each_task(tasks):
    """Return process RSS in MiB after each simulated worker task encodes random words with a new tokenizer."""
    tokenizer = Tokenizer(
        models.BPE(
            {
                byte: token_id
                for token_id, byte in enumerate(pre_tokenizers.ByteLevel.alphabet())
            },
            [],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    rng = random.Random(0)
    texts = pa.array(
        ["".join(rng.choices(string.ascii_letters, k=30)) for _ in range(4000)]
    )
    rss_mib = []
    for _ in range(tasks):
        BatchTokenizer(tokenizer.to_str()).encode(texts)
        pa.default_memory_pool().release_unused()
        resident_pages = int(Path("/proc/self/statm").read_text().split()[1])
        rss_mib.append(resident_pages * os.sysconf("SC_PAGE_SIZE") >> 20)
    return rss_mib


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BatchTokenizer(Path(path).read_text(encoding="utf-8")), reference_encoder(
        path
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_splitting_preserves_token_ids(tokenizers, texts):
    batch_tokenizer, reference_encode = tokenizers
    encoded = batch_tokenizer.encode(pa.array(["skipped", *texts]).slice(1))
    assert list(map(unpacked, encoded.to_pylist())) == list(
        map(reference_encode, texts)
    )


def test_worker_does_not_leak_memory_across_tasks():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        rss_mib = executor.submit(megabytes_after_each_task, 25).result()
    assert rss_mib[-1] - rss_mib[4] < 20


def test_round_trip(spark):
    segments = (
        pack_documents(table(spark, DOCUMENTS), sequence_length=48)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    documents, position = [], 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 48)
        assert 0 < segment.length == len(unpacked(segment.ids)) <= 48 - segment.offset
        position += segment.length
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert segment.start == len(documents[-1][2])
        documents[-1][2].extend(unpacked(segment.ids))

    encode = reference_encoder(default_tokenizer_path())
    expected = Counter(
        (doc_id, len(ids := (*encode(text), 0)), ids) for doc_id, text in DOCUMENTS
    )
    assert (
        Counter(
            (doc_id, num_tokens, tuple(ids)) for doc_id, num_tokens, ids in documents
        )
        == expected
    )


@pytest.mark.parametrize(
    "documents, last", [(11, [5, 5, 5, 9, 9, 9, 9, 9]), (12, [5, 5, 5, 5])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, documents, last):
    segments_df = pack_documents(
        table(spark, [(doc_id, "") for doc_id in range(documents)]),
        sequence_length=8,
        end_id=5,
    )
    first, second = (
        assemble_sequences(segments_df, sequence_length=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert (unpacked(first.ids), unpacked(second.ids)) == ([5] * 8, last)
    assert list(map(tuple, second.boundaries)) == [
        (doc_id, doc_id - 8, 1) for doc_id in range(8, documents)
    ]


def test_empty_input(spark):
    assert pack_documents(table(spark, [])).isEmpty()
