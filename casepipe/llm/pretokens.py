"""Pre-tokenization: splitting texts into the words, numbers and symbol runs that BPE merges never cross."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from casepipe.llm.batches import Terms, get_utf8_buffers, to_list_array, encode_terms

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"
_WORD_TERMINATOR_BYTES = b"\n!,.:;?"
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class Pretokenizer:
    """Applies a tokenizer's normalizer and split pattern once per distinct segment in a batch.

    Texts are first segmented at guaranteed pre-token boundaries: a space before a visible character, or punctuation
    after a letter. Most segments are plain words, which map to a single pre-token and are normalized in bulk.
    Special tokens are kept as separate pre-tokens.
    """

    def __init__(
        self,
        normalizer: Normalizer | None,
        splitter: PreTokenizer,
        special_tokens: list[str],
    ):
        self._normalizer = normalizer
        self._splitter = splitter
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")

        # Lookup tables indexed by adjacent byte pair: whether to split before the pair or between its bytes.
        self._cuts_before, self._cuts_between = np.zeros((2, 256, 256), bool)
        self._cuts_before[ord(" ")] = True
        self._cuts_before[
            :,
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
        ] = False
        self._cuts_between[
            np.ix_(list(string.ascii_letters.encode()), list(_WORD_TERMINATOR_BYTES))
        ] = True
        for token_bytes in map(list, map(str.encode, special_tokens)):
            self._cuts_between[token_bytes[:-1], token_bytes[1:]] = False

        (probe,) = self._split(" Word")
        self._keeps_space = " " in probe
        self._keeps_case = "W" in probe

    def __call__(self, texts: pa.StringArray) -> Terms:
        segments = self._stretches(texts)
        is_plain = np.asarray(pc.match_substring_regex(segments.distinct, _PLAIN_WORD))
        plain_words = self._normalized(segments.distinct.filter(is_plain))
        non_plain = pa.array(
            map(self._split, segments.distinct.filter(~is_plain).to_pylist()),
            pa.list_(pa.string()),
        )
        pretoken_lists = pa.concat_arrays(
            [to_list_array(np.arange(len(plain_words) + 1), plain_words), non_plain]
        )
        list_indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )

        pretokens = encode_terms(
            pretoken_lists.values, pretoken_lists.offsets.to_numpy()
        )
        code_lists = (
            to_list_array(pretokens.bounds, pretokens.codes)
            .take(list_indices)
            .take(segments.codes)
        )
        return Terms(
            pretokens.distinct,
            code_lists.values.to_numpy(),
            code_lists.offsets.to_numpy()[segments.bounds],
        )

    def _stretches(self, texts: pa.StringArray) -> Terms:
        data, offsets = get_utf8_buffers(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._cuts_before.ravel()[byte_pairs]
        is_boundary[1:-1] |= self._cuts_between.ravel()[byte_pairs]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return encode_terms(segments, np.searchsorted(boundaries, offsets))

    def _normalized(self, words: pa.StringArray) -> pa.StringArray:
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        return words if self._keeps_case else pc.utf8_lower(words)

    def _split(self, segment: str) -> list[str]:
        if self._special.search(segment) is None:
            normalized = (
                self._normalizer.normalize_str(segment)
                if self._normalizer is not None
                else segment
            )
            return [
                pretoken for pretoken, _ in self._splitter.pre_tokenize_str(normalized)
            ]
        parts = self._special.split(segment)
        return [
            pretoken
            for i, part in enumerate(parts)
            for pretoken in ([part] if i % 2 else self._split(part))
        ]
