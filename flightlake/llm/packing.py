"""Packs documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each document and stores its token ids with their offset within the partition. A prefix
sum over the partition totals converts these to global offsets, and the second pass splits the token stream
into windows. Neither pass shuffles any tokens, and only the last sequence can be partially filled.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from flightlake.llm.batches import (
    Batches,
    lengths_to_offsets,
    releasing_memory,
    slice_batches,
)
from flightlake.llm.tables import (
    select_id_and_text,
    materialize_in_small_batches,
    with_partition_offsets,
)
from flightlake.llm.tokenizing import ID_BYTES, BatchTokenizer, default_tokenizer_path

SEQUENCE_LENGTH = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Split tokenized documents at sequence boundaries and return one row per segment.

    Each text is tokenized in full and followed by `end_id`. A segment has its `doc_id`, its `start` in the
    document, its `length`, the document's `doc_tokens`, its `sequence_id`, its `offset` in that sequence, and its
    `ids` as little-endian unsigned 32-bit integers. Documents are packed in input order.

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. Every row is packed,
    even if its id is null or duplicated. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokens = _tokenize(documents, tokenizer_path or default_tokenizer_path(), end_id)
    tokenized = materialize_in_small_batches(tokens, "tokens")
    doc_start = col("partition_offset") + col("local_offset")
    doc_end = doc_start + col("doc_tokens")
    seq_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    segments = with_partition_offsets(tokenized, col("doc_tokens")).withColumn(
        "sequence_id", explode(seq_ids)
    )

    seq_start = col("sequence_id") * sequence_length
    segment_start = greatest(doc_start, seq_start)
    segment_end = least(doc_end, seq_start + sequence_length)
    start = segment_start - doc_start
    length = segment_end - segment_start
    return segments.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
        substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return `n_tokens`, `ids` and the segment `boundaries` (doc_id, offset, length) for each `sequence_id`.

    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment))
    padded = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    boundaries = arrays_zip("pieces.doc_id", "pieces.offset", "pieces.length")
    return sequences.select(
        "sequence_id", "n_tokens", padded.alias("ids"), boundaries.alias("boundaries")
    )


def _tokenize(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    # Ship the tokenizer definition in the task closure so executors don't need a copy of the file.
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    @releasing_memory
    def tokenize_partition(batches: Batches) -> Batches:
        tokenizer, next_offset = None, 0
        for batch in slice_batches(batches):
            tokenizer = tokenizer or BatchTokenizer(definition)
            ids = pc.binary_join_element_wise(
                tokenizer.encode(batch["text"]), end_bytes, b""
            )
            token_counts = pc.binary_length(ids).cast(pa.int64()).to_numpy() // ID_BYTES
            offsets = next_offset + lengths_to_offsets(token_counts)
            next_offset = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "doc_tokens": token_counts,
                    "local_offset": offsets[:-1],
                }
            )

    schema = "doc_id long, ids binary, doc_tokens long, local_offset long"
    return (
        select_id_and_text(documents)
        .mapInArrow(tokenize_partition, schema)
        .withColumn("partition", spark_partition_id())
    )
