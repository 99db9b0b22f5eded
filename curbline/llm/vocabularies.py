"""Loaders for pretrained tokenizer vocabularies. Each file is read once on the driver and then broadcast."""

import base64
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters outside printable Latin, which Unicode versions may classify differently, and very long runs.
_FALLBACK_PATTERN = r"[^\t\n\r\x20-\x7e\x{a1}-\x{24f}]|\S{200}|\s{200}"

Encoders = tuple[Tokenizer, tiktoken.Encoding | None]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def load_ranks(path: str) -> tiktoken.Encoding:
    """Load a tiktoken rank file, which has one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return _build_encoding(
        path, {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def load_encoders(path: str) -> Encoders:
    """Load a ``tokenizers`` file and, for plain byte-level BPE, build a faster tiktoken encoding of its vocabulary."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ranks = _extract_byte_ranks(json.loads(tokenizer.to_str()))
    return tokenizer, _build_encoding(path, ranks) if ranks else None


def encode(texts: pa.Array, encoders: Encoders) -> Iterator[np.ndarray]:
    """Yield each text's token IDs without adding special tokens, using the tiktoken fast path where possible."""
    tokenizer, fast_encoding = encoders
    added_token_patterns = [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    fallback_mask = pc.match_substring_regex(
        texts, "|".join([_FALLBACK_PATTERN, *added_token_patterns])
    )
    for text, needs_fallback in zip(texts, fallback_mask.to_pylist()):
        if needs_fallback or fast_encoding is None:
            token_ids = tokenizer.encode(text.as_py(), add_special_tokens=False).ids
        else:
            token_ids = fast_encoding.encode_ordinary(text.as_py())
        yield np.array(token_ids, "<u4")


def _build_encoding(name: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        name, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks. Return None unless the tokenizer is plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return None
    unsupported_options = (
        model[option]
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        return None
    # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    vocabulary = model["vocab"]
    merged_tokens = [left + right for left, right in model["merges"]]
    token_ids = [vocabulary[token] for token in merged_tokens]
    if token_ids != sorted(set(token_ids)) or any(
        chr(code_point) not in vocabulary for code_point in byte_decoder
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in [*map(chr, byte_decoder), *merged_tokens]
    }
