"""Split texts into pre-tokens, the units within which a BPE tokenizer applies merges."""

import functools
import itertools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from txlens.llm.arrays import list_offsets
from txlens.sources.tables import InvalidInput

# Default split pattern of a byte-level pre-tokenizer, used when the tokenizer file specifies none.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_spare_code_points = itertools.count(256)
BYTE_SYMBOLS = "".join(
    chr(
        byte
        if chr(byte).isprintable() and byte != ord(" ")
        else next(_spare_code_points)
    )
    for byte in range(256)
)
_SYMBOL_BYTES = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

_SPACE_COLLAPSE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NORMALIZERS = (
    ({"type": "NFC"}, functools.partial(unicodedata.normalize, "NFC")),
    (_SPACE_COLLAPSE, functools.partial(re.compile(r"\s(?:\s+|(?<! ))").sub, " ")),
    ({"type": "Lowercase"}, str.lower),
)


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def to_symbols(pretoken: str) -> str:
    """Encode a pre-token as byte-level vocabulary symbols, one per UTF-8 byte."""
    return pretoken.encode().decode("latin-1").translate(BYTE_SYMBOLS)


def from_symbols(symbols: str) -> str:
    """Decode byte-level symbols to text, replacing invalid UTF-8 with U+FFFD."""
    return (
        symbols.translate(_SYMBOL_BYTES)
        .encode("latin-1", "replace")
        .decode(errors="replace")
    )


@functools.cache
def _version_sensitive_char_pattern() -> re.Pattern:
    """Return a regex for characters that Python and the tokenizers library may treat differently.

    The two use different Unicode versions, which agree on characters unchanged since version 3.2.
    Only Python special-cases final sigma when lowercasing and treats four separators as whitespace.
    """

    def is_stable(char: str) -> bool:
        old = unicodedata.ucd_3_2_0.category(char)
        current = unicodedata.category(char)
        return (
            old not in ("Cn", "Cs")
            and old[0] == current[0]
            and char not in "Σ\x1c\x1d\x1e\x1f"
        )

    stable_chars = [
        c for c in map(chr, range(0x10000)) if all(map(is_stable, c + c.lower()))
    ]
    return re.compile(f"[^{re.escape(''.join(stable_chars))}]")


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _split_pattern(pre_tokenizer: dict | None) -> str:
    match _steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise InvalidInput("the tokenizer must be byte-level and split by a single pattern")


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: text `t` is `distinct[indices[bounds[t]:bounds[t + 1]]]`."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


class Pretokenizer:
    """Normalizes and splits text exactly as the tokenizers library does for a `tokenizer.json`.

    Each special token becomes its own pre-token. Texts whose characters are stable across Unicode
    versions are split in Python, which is several times faster. Others fall back to the library.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self._pattern = regex.compile(_split_pattern(spec["pre_tokenizer"]))
        self._normalizers = [
            next(
                (normalize for config, normalize in _NORMALIZERS if config == step),
                None,
            )
            for step in _steps(spec["normalizer"], "normalizers")
        ]
        added_tokens = spec["added_tokens"]
        flags = ("normalized", "lstrip", "rstrip", "single_word")
        if any(token[flag] for token in added_tokens for flag in flags):
            raise InvalidInput("added tokens must match verbatim, wherever they stand")
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, texts: pa.Array) -> Pretokens:
        """Split a batch of texts into dictionary-encoded pre-tokens."""
        all_pretokens, counts = [], []
        for text in texts.to_pylist():
            start = len(all_pretokens)
            for pretokens in self._parts(text):
                all_pretokens += pretokens
            counts.append(len(all_pretokens) - start)
        encoded = pa.array(all_pretokens, pa.string()).dictionary_encode()
        return Pretokens(
            encoded.dictionary, encoded.indices.to_numpy(), list_offsets(counts)
        )

    def _parts(self, text: str) -> Iterator[list[str]]:
        for part in self._specials.split(text):
            if part in self.special_ids:
                yield [part]
            elif None in self._normalizers or _version_sensitive_char_pattern().search(
                part
            ):
                yield self._split_by_library(part)
            else:
                for normalize in self._normalizers:
                    part = normalize(part)
                yield self._pattern.findall(part, concurrent=False)

    def _split_by_library(self, part: str) -> list[str]:
        if self.library.normalizer is not None:
            part = self.library.normalizer.normalize_str(part)
        return [
            from_symbols(s)
            for s, _ in self.library.pre_tokenizer.pre_tokenize_str(part)
        ]
