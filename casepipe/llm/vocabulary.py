"""Byte-level BPE vocabularies loaded from `tokenizers` JSON files."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer, Split

from casepipe.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    get_utf8_buffers,
    to_list_array,
)
from casepipe.llm.merges import MergeTable
from casepipe.llm.pretokens import Pretokenizer

# Words are deduplicated within a batch, so larger batches lower the tokenization cost per word.
TOKENIZE_BATCH_BYTES = BATCH_BYTES

# Split patterns for which `Pretokenizer` can safely pre-split texts: the byte-level pre-tokenizer's built-in
# pattern, and a variant that drops whitespace and splits numbers into single digits.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: visible Latin-1 is unchanged, and the rest start at U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class Vocabulary:
    """An array-backed vocabulary. The file is read once on the driver, and the arrays are serialized with the tasks.

    Raises ValueError if the file uses unsupported features that would lead to incorrect encodings.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _validate_supported_features(spec)
        model = spec["model"]
        byte_to_char = _bytes_to_unicode()
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = model["vocab"] | special_tokens
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]

        self.pretokenize = Pretokenizer(
            tokenizer.normalizer, _splitter(spec), list(special_tokens)
        )
        self._merges = MergeTable(
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
            ).reshape(-1, 3)
        )
        self._byte_ids = np.array([ids[char] for char in byte_to_char], np.int32)
        word_suffix = model.get("end_of_word_suffix") or ""
        self._last_byte_ids = np.array(
            [ids[char + word_suffix] for char in byte_to_char], np.int32
        )
        self._specials = pa.array(list(special_tokens), pa.string())
        self._special_ids = np.array(list(special_tokens.values()), np.int32)

        # Without a decoder, `tokenizers` joins the raw token strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        token_bytes = [b""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            is_byte_encoded = spec["decoder"] and token not in special_tokens
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if is_byte_encoded
                else token.encode()
            )
        self._pieces = pa.array(token_bytes, pa.binary())

    def pieces(self, pretokens: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each pre-token."""
        special_idx = pc.index_in(pretokens, self._specials)
        data, offsets = get_utf8_buffers(
            pc.if_else(special_idx.is_valid(), " ", pretokens.cast(pa.string()))
        )
        symbols = self._byte_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_byte_ids[data[last_idx]]
        symbols[last_idx[np.asarray(special_idx.is_valid())]] = self._special_ids[
            special_idx.drop_null().to_numpy()
        ]
        ids, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(offsets, ids)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token IDs, applying BPE merges once per distinct pre-token."""
        pretokens = self.pretokenize(texts)
        ids_per_pretoken = self.pieces(pretokens.distinct).take(pretokens.codes)
        return to_list_array(
            ids_per_pretoken.offsets.to_numpy()[pretokens.bounds],
            ids_per_pretoken.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. Null and unknown IDs are skipped, matching `tokenizers`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        unknown_idx = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._pieces)))
        tokens = to_list_array(
            offsets - np.searchsorted(unknown_idx, offsets),
            self._pieces.take(np.delete(flat_ids, unknown_idx)),
        )
        return pc.binary_join(tokens, self._separator)


def _validate_supported_features(spec: dict) -> None:
    model = spec["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            unsupported.append(f"added token {token['content']!r}")
    if model["type"] != "BPE":
        unsupported.append(f"model {model['type']}")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {spec['decoder']['type']}")
    steps = (
        spec["normalizer"].get("normalizers", [spec["normalizer"]])
        if spec["normalizer"]
        else []
    )
    unsupported += [
        f"normalizer {step['type']}" for step in steps if step not in _NORMALIZERS
    ]
    if unsupported:
        raise ValueError(f"unsupported in a vocabulary: {', '.join(unsupported)}")


def _splitter(spec: dict) -> PreTokenizer:
    """Build the split step of the configured pre-tokenizer, without the byte-to-Unicode mapping."""
    match spec["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return Split(Regex(BYTE_LEVEL_PATTERN), "isolated")
        case {
            "pretokenizers": [
                split,
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            if split == {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            }:
                return Split(Regex(WORD_PATTERN), "removed", invert=True)
    raise ValueError("unsupported in a vocabulary: its pre-tokenizer")
