"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.arrays import Texts, sizes_to_offsets, text_batch_slices

_REMEMBERED_BYTES = 12 << 20
_ENCODE_BATCH_BYTES = 1 << 16
_WORDS_PER_LINE = 32

_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# A byte-level vocabulary maps printable bytes to themselves, and all other bytes to U+0100 and above.
_PRINTABLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE)
).astype("<u2")
_NUL = chr(_BYTE_TO_UNICODE[0])


class Encoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does, but never truncates or pads.

    Byte-level BPE never merges across word boundaries. For such tokenizers, texts are split into pieces at word
    ends, and each distinct piece is encoded once and cached instead of being encoded at every occurrence.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_piece = _can_split_at_word_boundaries(self._tokenizer, vocabulary)
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._reused = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, treating null as an empty string."""
        if not self._by_piece:
            return self._encode_any(texts.fill_null(""))
        data, offsets = Texts.of(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[_word_ends(data)] = boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = Texts(data, boundaries).to_arrow().dictionary_encode()
        ids = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _forget_rare(self) -> None:
        """Evict cached pieces that have not been reused since the last eviction."""
        pieces = self._pieces.filter(self._reused)
        ids = self._ids.filter(self._reused)
        self._pieces, self._ids, self._reused = pieces, ids, np.zeros(len(pieces), bool)

    def _encode_distinct(self, pieces: pa.Array) -> pa.LargeListArray:
        while self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget_rare()
        cache_idx = np.full(len(pieces) + 1, -1)
        cache_idx[
            pc.index_in(self._pieces, pieces).fill_null(len(pieces)).to_numpy()
        ] = np.arange(len(self._pieces))
        cache_idx = cache_idx[:-1]
        self._reused[cache_idx[cache_idx >= 0]] = True

        misses = np.flatnonzero(cache_idx < 0)
        is_word = pc.match_substring_regex(
            pieces.take(misses), _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = pieces.take(misses[is_word])
        non_words = pieces.take(misses[~is_word])
        cache_idx[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._pieces, self._ids, self._reused = (
            pa.concat_arrays([self._pieces, words, non_words]),
            pa.concat_arrays(
                [self._ids, self._encode_words(words), self._encode_any(non_words)]
            ),
            np.pad(self._reused, (0, len(misses))),
        )
        return self._ids.take(cache_idx)

    def _encode_any(self, texts: pa.Array) -> pa.LargeListArray:
        return _encode(self._tokenizer, texts)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode single words without pre-tokenization, batched into lines delimited by NUL, which never merges."""
        data, offsets = Texts.of(words)
        byte_level_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], 0)]
            .tobytes()
            .decode("utf-16-le")
        )
        line_starts = (offsets + np.arange(len(offsets)))[::_WORDS_PER_LINE].tolist()
        lines = pa.array(
            [
                byte_level_text[start:stop]
                for start, stop in zip(line_starts, [*line_starts[1:], None])
            ]
        )
        ids = _encode(self._merges_only, lines).values.to_numpy()
        is_sep = ids == self._tokenizer.token_to_id(_NUL)
        return pa.LargeListArray.from_arrays(
            np.append(0, np.flatnonzero(is_sep) - np.arange(len(words))), ids[~is_sep]
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """Return the per-process encoder, so that successive tasks on a worker reuse its piece cache."""
    return Encoder(tokenizer_json)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.LargeListArray:
    sizes, ids = [], [np.empty(0, np.uint32)]
    for row_slice in text_batch_slices(texts, _ENCODE_BATCH_BYTES):
        encodings = tokenizer.encode_batch_fast(
            texts[row_slice].to_pylist(), add_special_tokens=False
        )
        sizes += map(len, encodings)
        ids.append(
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
        )
    return pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), np.concatenate(ids))


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets that no token spans: whitespace after a visible character, or a period or comma after a letter."""
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev = data.take(positions - 1, mode="clip")
    lead = data.take(positions - 2, mode="clip")
    # UTF-8 lead bytes C3-DF cover U+00C0-U+07FF, which has no whitespace. C3 starts a letter except for two symbols.
    after_visible = (0x21 <= prev) & (prev <= 0x7E) | (0xC3 <= lead) & (lead <= 0xDF)
    lowered = prev | 0x20
    after_letter = (ord("a") <= lowered) & (lowered <= ord("z")) | (lead == 0xC3) & (
        prev != 0x97
    ) & (prev != 0xB7)
    return positions[
        np.where(data[positions] <= ord(" "), after_visible, after_letter)
        & (positions > 1)
    ]


def _can_split_at_word_boundaries(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and "".join(vocabulary).count(_NUL) == 1
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
