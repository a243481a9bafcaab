"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
import zlib
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratelake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
)
from ratelake.llm.tasks import cache_per_stage
from ratelake.llm.words import WHITE_SPACE, WordCache, Words, classify_bytes

_UNICODE_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
# A common split pattern for English text. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output is unchanged when the text is split at the start of a whitespace run.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PUNCTUATION = ".,;:!?"
# Latin, Greek and Cyrillic letters, each of which is normalized independently of the next.
_LETTERS = [chr(code) for code in range(0x530) if chr(code).isalpha()]
_TEXTS_PER_CALL = 256


class TokenIds(NamedTuple):
    """Flattened token ids for a batch of texts; text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def ended_with(self, end_id: int) -> "TokenIds":
        return TokenIds(
            np.insert(self.values, self.bounds[1:], end_id),
            self.bounds + np.arange(len(self.bounds)),
        )

    def checksums(self) -> pa.Array:
        """Return the CRC-32 of each text's token ids, encoded as little-endian unsigned 32-bit integers."""
        ids = self.values.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in pairwise(self.bounds)],
            pa.int64(),
        )


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file. Its contents are serialized with the tasks, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    Most tokenizers never look across the start of a whitespace run, or from a letter to following punctuation.
    For these, texts are split at those boundaries and each distinct word is encoded once, which is many times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_words)
            if _supports_per_word_encoding(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> TokenIds:
        if self._memo is None:
            return TokenIds(
                *from_list_array(
                    self._encode_each(to_binary_array(*from_binary_array(texts)))
                )
            )
        words = _pretokenize(texts)
        distinct_ids, indices = self._memo.look_up(words.values)
        values, word_offsets = from_list_array(distinct_ids.take(indices))
        return TokenIds(values, word_offsets[words.bounds])

    @cached_property
    def _plain_forms(self) -> dict[int, str]:
        """Map a leading space, and each letter that causes no split, to its normalized and pre-tokenized form."""
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer
            else str
        )

        def get_pretokens(text: str) -> list[str]:
            return [
                token
                for token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalize(text)
                )
            ]

        probes = {ord(letter): get_pretokens(f"a{letter}a") for letter in _LETTERS}
        translations = {
            code: tokens[0][1:-1] for code, tokens in probes.items() if len(tokens) == 1
        }
        return translations | {ord(" "): get_pretokens(" a")[0][:-1]}

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode words. Those covered by ``_plain_forms`` are single pre-tokens and take a fast path to the model."""
        letters = "".join(map(chr, self._plain_forms)).strip()
        is_plain = pc.match_substring_regex(
            words.view(pa.large_string()), rf"\A ?[{letters}]+\z"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.filter(is_plain).to_numpy(zero_copy_only=False):
            ids += [
                token.id
                for token in tokenize(word.decode().translate(self._plain_forms))
            ]
            offsets.append(len(ids))
        fallback_ids = self._encode_each(words.filter(~is_plain))
        indices = (
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [fallback_ids, to_list_array(pa.array(ids, pa.int32()), offsets)]
        ).take(indices)

    def _encode_each(self, texts: pa.LargeBinaryArray) -> pa.ListArray:
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_CALL):
            strings = [text.decode(errors="replace") for text in batch]
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            encoded_batches.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(encoded_batches)


@cache_per_stage
def get_encoder(definition: str, specials_as_text: bool = False) -> Encoder:
    """Return the worker process's cached encoder, so that later tasks reuse its word cache."""
    return Encoder(definition, specials_as_text)


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config.get(component)
            else []
        )

    def splits_on_whitespace(step: dict) -> bool:
        if step["type"] == "Split":
            return (step["pattern"], step["behavior"], step["invert"]) == (
                {"Regex": _WORD_PATTERN},
                "Removed",
                True,
            )
        return step["type"] == "ByteLevel" and step.get("use_regex", True)

    def is_self_contained(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        may_be_split = any(
            character.isspace() or character in _PUNCTUATION
            for character in token["content"]
        )
        return not (depends_on_context or may_be_split or token["content"].isalpha())

    pretokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pretokenizers)
        and splits_on_whitespace(pretokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pretokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pretokenizers)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(is_self_contained(token) for token in config.get("added_tokens", []))
    )


def _pretokenize(texts: pa.Array) -> Words:
    """Split before ASCII whitespace that follows non-whitespace, and punctuation that follows an ASCII letter."""
    data, text_offsets = from_binary_array(texts)
    byte_classes = classify_bytes(
        data, WHITE_SPACE, _PUNCTUATION.encode(), string.ascii_letters.encode()
    )
    spaces = np.flatnonzero(byte_classes == 1)
    punctuation = np.flatnonzero(byte_classes == 2)
    preceding_bytes = np.ndarray(len(data) + 1, ">u4", bytes(4) + data, strides=1)[
        spaces
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = is_boundary[
        punctuation[byte_classes[punctuation - 1] == 3]
    ] = True
    for width in (1, 2, 3):
        codes = [
            int.from_bytes(space) for space in _UNICODE_SPACES if len(space) == width
        ]
        is_boundary[spaces[np.isin(preceding_bytes & (256**width - 1), codes)]] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )
