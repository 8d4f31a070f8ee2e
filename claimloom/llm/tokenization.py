"""Byte-level BPE encoding and decoding of text columns, using a tokenization automaton.

Token ids are packed into binary values as little-endian uint32, the layout that training reads.
Spark's `length`, `substring`, `concat` and hash functions work on them directly.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from claimloom.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_binary_array,
)
from claimloom.llm.automaton import Automaton
from claimloom.llm.tasks import apply_arrow_udf

TOKEN_DTYPE = np.dtype("<u4")
# Each distinct chunk in a batch is encoded once, so large batches save most of the work.
BATCH_BYTES = 32 * 2**20
# Each batch is processed in steps of these sizes to keep intermediate arrays small.
BYTES_PER_STEP = 2**18
CHUNKS_PER_STEP = 8_000

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(b): b for b in _PRINTABLE_BYTES} | {
    chr(0x100 + n): b for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
# During encoding, each special token is one placeholder character, starting at this code point.
FIRST_PLACEHOLDER = 0x200

# Latin, Greek and Cyrillic, whose letters are never composed together by Unicode normalisation.
SIMPLE_SCRIPTS = range(0x530)
# The last two UTF-8 bytes of each non-ASCII whitespace character, as an integer.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(space.encode()[-2:], "big")
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001)))
]
# A tokenizer is accepted only if it splits this into the same words with and without chunking.
PROBE_TEXT = (
    "It's 12.5, Dr. O'Neil said.\n\n  Two  spaces,\ta tab;\r\nÉté… é (x), y.z "
)


class Vocabulary:
    """A byte-level BPE tokenizer compiled from a tokenizer file.

    The tokenizers library is used only for the normalisation and pre-tokenization set in the file.
    The file's truncation, padding and post-processor are not used.
    """

    def __init__(self, path: str | os.PathLike):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(settings)
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps({**settings, "model": empty_model}))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        special_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._stand_ins = {
            text: chr(FIRST_PLACEHOLDER + n) for n, text in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._check_chunks(PROBE_TEXT + "".join(special_tokens))
        self._plain_chunk, self._plain_trim = self._plain_chunks()

        ids = settings["model"]["vocab"]
        suffix = settings["model"].get("end_of_word_suffix") or ""
        placeholder_ids = {
            self._stand_ins[text]: token_id for text, token_id in special_tokens.items()
        }
        inner_ids = {
            character: ids[character] for character in CHAR_TO_BYTE
        } | placeholder_ids
        final_ids = {
            character: ids[character + suffix] for character in CHAR_TO_BYTE
        } | placeholder_ids
        symbols = sorted({*inner_ids.values(), *final_ids.values()})
        self._inner = _places(inner_ids, symbols)
        self._final = _places(final_ids, symbols)
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in settings["model"].pop("merges")
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.automaton = Automaton(symbols, merges)

        # Without a decoder, token strings are output verbatim, separated by spaces.
        has_decoder = settings["decoder"] is not None
        self._separator = b"" if has_decoder else b" "
        id_to_bytes = {
            token_id: _token_to_bytes(text, has_decoder)
            for text, token_id in (ids | special_tokens).items()
        }
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    @classmethod
    def named(
        cls, name: str, tokenizer_dir: str | os.PathLike | None = None
    ) -> Vocabulary:
        """Load the tokenizer file `name` from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
        return cls(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as token ids. Invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = flatten_binary_array(texts)
        chunk_offsets = find_chunk_offsets(data, offsets)
        first_chunk_indices = np.searchsorted(chunk_offsets, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        del chunk_offsets
        encoded_chunks = [
            self._encode_chunks(chunks.dictionary.slice(start, CHUNKS_PER_STEP))
            for start in range(0, len(chunks.dictionary) + 1, CHUNKS_PER_STEP)
        ]
        ids, id_offsets = flatten_binary_array(
            pa.concat_arrays(encoded_chunks).take(chunks.indices)
        )
        return to_binary_array(ids, id_offsets[first_chunk_indices])

    def decode(self, ids: pa.BinaryArray) -> pa.StringArray:
        """Decode each sequence of token ids to text. Unknown ids are skipped."""
        data, offsets = flatten_binary_array(ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("token ids must be whole 32-bit integers")
        tokens = self._labels.take(
            np.minimum(data.view(TOKEN_DTYPE), len(self._labels) - 1)
        )
        valid_offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))
        token_lists = pa.ListArray.from_arrays(
            valid_offsets[offsets // TOKEN_DTYPE.itemsize], tokens.drop_null()
        )
        texts = pc.binary_join(token_lists, self._separator).to_numpy(False)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into the words that BPE merges apply within, one character per byte."""
        if self._special.search(text):
            parts = self._special.split(text)
            words = self.words(parts[0])
            for special_token, segment in zip(parts[1::2], parts[2::2]):
                words += [self._stand_ins[special_token], *self.words(segment)]
            return words
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        strings = chunks.view(pa.string())
        is_plain = pc.match_substring_regex(strings, self._plain_chunk).to_numpy(False)
        plain_chunks = pc.ascii_ltrim(strings.filter(is_plain), self._plain_trim)
        plain_codes, plain_offsets = flatten_binary_array(plain_chunks)
        other_chunks = chunks.filter(~is_plain).to_numpy(False)
        pretokenized = [
            self.words(chunk.decode(errors="replace")) for chunk in other_chunks
        ]
        words = list(chain.from_iterable(pretokenized))

        # The plain (fast path) chunks are encoded first, as one word each.
        lengths = np.append(
            np.diff(plain_offsets), np.fromiter(map(len, words), np.int64)
        )
        codes = np.append(
            plain_codes, np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        )
        symbols = self._inner.take(codes)
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final.take(codes[last_indices])
        ids, word_offsets = self.automaton.encode(symbols, lengths)
        offsets = word_offsets[
            lengths_to_offsets([1] * len(plain_chunks) + list(map(len, pretokenized)))
        ]
        encoded = to_binary_array(
            ids.astype(TOKEN_DTYPE), offsets * TOKEN_DTYPE.itemsize
        )
        return encoded.take(
            np.argsort(np.argsort(~is_plain, kind="stable"), kind="stable")
        )

    def _plain_chunks(self) -> tuple[str, str]:
        """Return a regex for chunks that are already one word, and the prefix to trim from them.

        Most chunks are an optional space followed by letters that the tokenizer leaves unchanged,
        so they can take a fast path that skips normalisation and pre-tokenization.
        """
        trim_chars = " " if self.words(" a") == ["a"] else ""
        # A chunk cannot contain a special token unless it contains that token's last character.
        special_last_chars = {text[-1] for text in self._stand_ins}

        def is_plain(letter: str) -> bool:
            return letter not in special_last_chars and all(
                [_token_to_bytes(word, True) for word in self.words(chunk)]
                == [chunk.lstrip(trim_chars).encode()]
                for chunk in (
                    f"{space}{letter}a{letter}{letter}" for space in ("", " ")
                )
            )

        letters = "".join(
            filter(is_plain, filter(str.isalpha, map(chr, SIMPLE_SCRIPTS)))
        )
        return f"^ ?[{letters}]+$" if letters else "^$", trim_chars

    def _check_chunks(self, text: str) -> None:
        data, offsets = flatten_binary_array(pa.array([text], pa.binary()))
        chunks = (
            to_binary_array(data, find_chunk_offsets(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        words = list(chain.from_iterable(map(self.words, chunks)))
        alphabet = {*CHAR_TO_BYTE, *self._stand_ins.values()}
        if words != self.words(text) or not alphabet.issuperset("".join(words)):
            raise ValueError(
                "the tokenizer must split into byte-level words at spaces and stops"
            )


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids` by encoding the full `text`, without adding special tokens.

    A null or empty text has no ids. Special token strings in the text are encoded as those tokens.
    Rows are encoded independently, without a shuffle, so duplicates are kept.
    """
    ids = apply_arrow_udf(
        documents.sparkSession, vocabulary.encode, "text", "binary", BATCH_BYTES
    )
    return documents.withColumn("token_ids", ids)


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded_text` by decoding `token_ids`, including special tokens.

    Null ids decode to an empty string.
    """
    text = apply_arrow_udf(df.sparkSession, vocabulary.decode, "token_ids", "string")
    return df.withColumn("decoded_text", text)


def find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus split points within each text that no word spans.

    Texts are split before each run of whitespace, and between a letter (a-z) and a period or comma.
    """
    chunk_offsets = []
    for start in range(0, len(data) + 1, BYTES_PER_STEP):
        # Each window has two bytes of lookbehind, and both ends of the data are padded with spaces.
        window = data[max(start - 2, 0) : start + BYTES_PER_STEP]
        window = np.pad(window, (0 if start else 2, 1), constant_values=ord(" "))[
            : BYTES_PER_STEP + 2
        ]
        current, previous = window[2:], window[1:-1]
        is_space = (window == ord(" ")) | (
            (window >= ord("\t")) & (window <= ord("\r"))
        )
        is_punctuation = (current == ord(".")) | (current == ord(","))
        after_letter = (previous >= ord("a")) & (previous <= ord("z"))
        is_boundary = (is_punctuation & after_letter) | (is_space[2:] & ~is_space[1:-1])

        after_non_ascii = np.flatnonzero(is_boundary & (previous >= 0x80))
        endings = (
            window[after_non_ascii].astype(np.uint16) << 8 | previous[after_non_ascii]
        )
        is_boundary[after_non_ascii] = ~np.isin(endings, WIDE_SPACE_ENDINGS)
        is_boundary[
            offsets[(offsets >= start) & (offsets < start + BYTES_PER_STEP)] - start
        ] = True
        chunk_offsets.append((start + np.flatnonzero(is_boundary)).astype(np.int32))
    return np.concatenate(chunk_offsets)


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"]
    unsupported_options = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in settings["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported_options.append(token["normalized"] and settings["normalizer"])
    if (
        model["type"] != "BPE"
        or not settings["pre_tokenizer"]
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE with plain special tokens is supported"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"the decoder {decoder['type']} is not supported")


def _places(char_to_id: dict[str, int], symbols: list[int]) -> np.ndarray:
    """Build a lookup table from code point or byte to its token's index in the sorted `symbols`."""
    lookup = np.zeros(ord(max(char_to_id)) + 1, np.int32)
    lookup[list(map(ord, char_to_id))] = np.searchsorted(
        symbols, list(char_to_id.values())
    )
    lookup[list(CHAR_TO_BYTE.values())] = lookup[list(map(ord, CHAR_TO_BYTE))]
    return lookup


def _token_to_bytes(token: str, byte_level: bool) -> bytes:
    if byte_level and all(character in CHAR_TO_BYTE for character in token):
        return bytes(map(CHAR_TO_BYTE.get, token))
    return token.encode()
