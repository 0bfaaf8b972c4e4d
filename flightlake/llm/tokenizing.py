"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

import itertools
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from flightlake.llm.batches import lengths_to_offsets

ID_BYTES = 4

_MAX_REMEMBERED_BYTES = 24 << 20
_FRAGMENTS_PER_CALL = 512

# Latin or Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary in the TOKENIZER_DIR directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BatchTokenizer:
    """Produces the same ids as tokenizing each full text, without special tokens.

    A byte-level tokenizer never merges across word boundaries. Texts are therefore split there, and each
    distinct fragment is encoded only once, which is several times faster. Other kinds of tokenizer get the
    texts unsplit. A special token string inside a text is treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model's word cache isn't freed with the model, so a reused worker would leak one per finished task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._may_cut = _encodes_words_independently(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null text as little-endian unsigned 32-bit integers."""
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = texts.buffers()[2][offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        split_mask = np.zeros(len(content) + 1, bool)
        if self._may_cut:
            _mark_safe_split_points(np.frombuffer(content, np.uint8), split_mask)
        split_mask[offsets] = True
        splits = np.flatnonzero(split_mask)
        fragments = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), content
        ).dictionary_encode()

        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        id_offsets = np.frombuffer(ids.buffers()[1], np.int32)[
            np.searchsorted(splits, offsets)
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(id_offsets), ids.buffers()[2]]
        )

    def _forget(self) -> None:
        self._known = pa.table(
            {
                "fragment": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.binary()),
            }
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the token ids of distinct fragments, encoding only those not cached from earlier batches."""
        if self._known.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # Probe the batch with the cached fragments. A hash table built on the cache would be several times its size.
        indices = pc.index_in(self._known["fragment"], value_set=fragments)
        cached_indices = indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(indices.is_valid())
        new_indices = np.delete(np.arange(len(fragments)), cached_indices)
        new = fragments.take(new_indices)
        new_ids = self._encode_new(new)
        self._known = pa.concat_tables(
            [self._known, pa.table({"fragment": new, "ids": new_ids})]
        )
        input_order = np.argsort(np.concatenate([cached_indices, new_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _encode_new(self, new: pa.Array) -> pa.Array:
        is_word = pc.and_(
            pc.match_substring_regex(new, _PLAIN_WORD_PATTERN), self._may_cut
        )
        ids = pa.nulls(len(new), pa.binary())
        for mask, encode in (
            (is_word, self._encode_words),
            (pc.invert(is_word), self._encode_any),
        ):
            batches = itertools.batched(
                new.filter(mask).to_numpy(zero_copy_only=False), _FRAGMENTS_PER_CALL
            )
            encoded = pa.chunked_array(
                [_to_binary_array(*encode(batch)) for batch in batches], pa.binary()
            )
            ids = pc.replace_with_mask(ids, mask, encoded.combine_chunks())
        return ids

    def _encode_any(self, fragments: Sequence[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids of all fragments, and the token count of each fragment."""
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(fragments)
        )

    def _encode_words(self, words: Sequence[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words like `_encode_any`, but twice as fast by skipping the unneeded pre-tokenization."""
        to_byte_level = normalizers.ByteLevel().normalize_str
        tokenize = self._tokenizer.model.tokenize
        tokens = list(
            map(tokenize, to_byte_level("\n".join(words)).split(to_byte_level("\n")))
        )
        return [token.id for word_tokens in tokens for token in word_tokens], np.array(
            list(map(len, tokens))
        )


def _to_binary_array(ids: list[int], lengths: np.ndarray) -> pa.Array:
    offsets = (ID_BYTES * lengths_to_offsets(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.array(ids, "<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    all_added_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_byte_level
        and all_added_special
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def _mark_safe_split_points(utf8: np.ndarray, split_mask: np.ndarray) -> None:
    """Mark offsets at which the byte-level pre-tokenizer splits regardless of the wider context."""
    is_letter = (utf8 | 0x20) - np.uint8(ord("a")) < 26
    is_visible = utf8 - np.uint8(ord("!")) < 94
    # All non-ASCII whitespace starts with the byte C2 or one of E1 to E3.
    starts_non_space = is_visible | ((utf8 > 0xC2) & (utf8 - np.uint8(0xE1) > 2))
    split_mask[1:-1] = is_letter[:-1] & ~is_letter[1:] & (utf8[1:] < 0x80)
    split_mask[:-2] |= (utf8[:-1] == ord(" ")) & starts_non_space[1:]
    split_mask[2:-1] |= (
        is_visible[:-2] & (utf8[1:-1] == ord("\n")) & starts_non_space[2:]
    )
