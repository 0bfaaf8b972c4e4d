"""Tests for Python worker memory overhead outside the executor heap. All texts are synthetic."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from flightlake.llm import packing, tokenizing
from flightlake.llm.tokenizing import BatchTokenizer, default_tokenizer_path
from tests.llm.corpora import generate_text, table


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def load_tokenizer():
    return BatchTokenizer(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def generate_distinct_word_batches(batches, words_per_batch=20_000):
    for batch_id in range(batches):
        text = " ".join(
            map(
                str, range(batch_id * words_per_batch, (batch_id + 1) * words_per_batch)
            )
        )
        yield pa.record_batch({"doc_id": [batch_id], "text": [text]})


def get_anonymous_rss_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def megabytes_kept_after(pickled_task):
    task = cloudpickle.loads(pickled_task)
    batches = list(generate_distinct_word_batches(5))
    baseline_mb = get_anonymous_rss_mb()
    assert sum(map(len, task(iter(batches)))) == len(batches)
    return get_anonymous_rss_mb() - baseline_mb


def peak_arrow_megabytes(batches):
    tokenizer = load_tokenizer()
    for batch in generate_distinct_word_batches(batches):
        tokenizer.encode(batch["text"])
    return pa.default_memory_pool().max_memory() >> 20


def test_tokenization_task_releases_memory(spark, monkeypatch):
    docs_df, pickled_tasks = table(spark, []), []
    original_map_in_arrow = type(docs_df).mapInArrow

    def spy_map_in_arrow(df, task, schema):
        pickled_tasks.append(cloudpickle.dumps(task))
        return original_map_in_arrow(df, task, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    packing.pack_documents(docs_df)
    assert run_in_subprocess(megabytes_kept_after, *pickled_tasks) < 25


def test_fragment_cache_has_low_memory_overhead():
    # The 300,000 cached fragments and their token IDs total about 10 MB.
    assert run_in_subprocess(peak_arrow_megabytes, 15) < 20


def test_tokenizer_batches_are_bounded_without_splitting_texts(spark, monkeypatch):
    class SizeCheckingTokenizer(BatchTokenizer):
        def encode(self, texts):
            assert texts[:-1].nbytes < 2 << 20
            return super().encode(texts)

    monkeypatch.setattr(packing, "BatchTokenizer", SizeCheckingTokenizer)
    lengths = dict(enumerate([2_000] * 500 + [800_000] + [2_000] * 5))
    docs_df = table(
        spark, [(doc_id, " the" * length) for doc_id, length in lengths.items()]
    ).coalesce(1)
    original_conf = spark.conf.getAll
    chunks_df = packing.pack_documents(docs_df)
    assert spark.conf.getAll == original_conf
    assert dict(chunks_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: length + 1 for doc_id, length in lengths.items()
    }


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    texts = pa.array([generate_text(seed, 100) for seed in range(20)])
    expected = load_tokenizer().encode(texts)
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 4_000)
    small_cache_tokenizer = load_tokenizer()
    assert (
        pa.concat_arrays(
            [small_cache_tokenizer.encode(texts.slice(i, 1)) for i in range(len(texts))]
        )
        == expected
    )
