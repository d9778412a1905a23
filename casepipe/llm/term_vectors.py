"""TF-IDF vectorization of texts over a fixed vocabulary.

Each lowercased word produces up to three terms:

- the word itself, such as `numbskulls`;
- its stem `numbs-`, shared by its inflections;
- the emphasized stem `numbs+`, if the stem occurs frequently in the text.

An extra catch-all term, indexed after the vocabulary, counts every word. Without it, L2 normalization would make a
single mention in a long text indistinguishable from a text that contains nothing else.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casepipe.llm.batches import (
    Terms,
    lengths_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    encode_terms,
    encode_words,
)
from casepipe.llm.block_max import Vectors

STEM_LETTERS = 5
# A stem is emphasized if it occurs at least twice, and at a rate of at least once per this many words.
WORDS_PER_EMPHASIS = 200

TERM_COUNTS_DDL = "counts array<struct<term: int, times: bigint>>"

_STEM_MARK, _STRESS_MARK = "-", "+"


class _BagsOfWords(NamedTuple):
    """Sparse counts: term `distinct[codes[i]]` has count `times[i]` in text `owners[i]`. `lengths` is in words."""

    distinct: pa.StringArray
    owners: np.ndarray
    codes: np.ndarray
    times: np.ndarray
    lengths: np.ndarray


def once_per_text(texts: pa.StringArray) -> Terms:
    """Return the distinct terms in each text."""
    bags = _build_bags_of_words(texts, pc.is_valid)
    return Terms(
        bags.distinct,
        bags.codes,
        lengths_to_offsets(np.bincount(bags.owners, minlength=len(texts))),
    )


def term_counts(terms: pa.StringArray, texts: pa.StringArray) -> list[pa.ListArray]:
    """Return the index and count (`times`) of every vocabulary term in each text, in the order of `terms`.

    The last entry is the total word count. A text with none of `terms` gets an empty list, so it has no neighbours.
    """
    bags = _build_bags_of_words(texts, lambda distinct: pc.is_in(distinct, terms))
    term_ids = pc.index_in(bags.distinct, terms).fill_null(-1).to_numpy()[bags.codes]
    matched_indices = np.unique(bags.owners)
    text_indices = np.append(bags.owners, matched_indices)
    counts = np.append(bags.times, bags.lengths[matched_indices])
    term_ids = np.append(term_ids, np.full(len(matched_indices), len(terms), np.int32))
    order = np.lexsort([term_ids, text_indices])
    entries = pa.StructArray.from_arrays(
        [term_ids[order], counts[order]], ["term", "times"]
    )
    return [
        to_list_array(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), entries
        )
    ]


def tf_idf(counts: pa.ListArray, idf: np.ndarray) -> Vectors:
    """Return L2-normalized TF-IDF vectors, weighting each term by `(1 + log(tf)) * idf`."""
    offsets = lengths_to_offsets(counts.value_lengths().to_numpy())
    terms, tf = (field.to_numpy() for field in counts.flatten().flatten())
    weights = (1 + np.log(tf)) * idf[terms]
    text_indices = offsets_to_parent_indices(offsets)
    return Vectors(
        offsets,
        terms,
        weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices],
    )


def _build_bags_of_words(
    texts: pa.StringArray, predicate: Callable[[pa.StringArray], pa.BooleanArray]
) -> _BagsOfWords:
    """Count each text's terms that match `predicate`. Words are alphanumeric runs; emphasized stems count once."""
    words = encode_words(
        pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " ")
        )
    )
    lowercased = pc.utf8_lower(words.distinct)
    stems = pc.utf8_slice_codeunits(lowercased, 0, STEM_LETTERS)
    variants = [
        lowercased,
        *(
            pc.binary_join_element_wise(stems, suffix, "")
            for suffix in (_STEM_MARK, _STRESS_MARK)
        ),
    ]
    distinct, term_codes, _ = encode_terms(pa.concat_arrays(variants), words.bounds)
    terms = Terms(
        distinct,
        term_codes.reshape(len(variants), -1).T[words.codes].ravel(),
        len(variants) * words.bounds,
    )

    offsets, codes, counts = terms.frequencies(np.asarray(predicate(distinct)))
    text_indices = offsets_to_parent_indices(offsets)
    lengths = np.diff(words.bounds)
    is_emphasized = np.asarray(pc.ends_with(distinct, _STRESS_MARK))[codes]
    mask = ~is_emphasized | (
        (counts > 1) & (counts * WORDS_PER_EMPHASIS >= lengths[text_indices])
    )
    return _BagsOfWords(
        distinct,
        text_indices[mask],
        codes[mask],
        np.where(is_emphasized, 1, counts)[mask],
        lengths,
    )
