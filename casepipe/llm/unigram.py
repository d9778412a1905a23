"""A unigram language model, used as a baseline for context model scores."""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log10, zeroifnull

from casepipe.llm.batches import Terms, encode_words
from casepipe.llm.term_sums import TermValues, count_terms
from casepipe.sources.workspace import materialize

SMOOTHING = 0.5

# Words are lowercased, so they cannot collide with this token.
_END_TOKEN = "END"


@dataclass(frozen=True)
class UnigramModel:
    """Training counts (`term`, `n`), with the total token count (`tokens`) and vocabulary size (`different`)."""

    counts: DataFrame
    tokens: int
    different: int

    def term_values(self) -> TermValues:
        """Return each token's contribution to a text's `n_tokens`, `n_known` and log10 probability `base_score`."""
        return TermValues(
            _tokenize, self.counts.withColumns(self._values()), self._look_up
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        return df.join(self.counts, "term", "left").withColumns(self._values())

    def _values(self) -> dict[str, Column]:
        count = zeroifnull("n")
        smoothed_total = self.tokens + SMOOTHING * (self.different + 1)
        return {
            "n_tokens": lit(1).cast("long"),
            "n_known": (count > 0).cast("long"),
            "base_score": log10(count + SMOOTHING) - math.log10(smoothed_total),
        }


def fit_unigram(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model on all rows. Each text is ASCII-lowercased, split on ASCII whitespace and given an end token.

    Additive smoothing adds `SMOOTHING` to every count, including that of one extra out-of-vocabulary token.
    """
    counts_df = materialize(count_terms(docs, _tokenize, "string"))
    total_tokens, vocab_size = counts_df.agg(F.sum("n"), F.count("*")).first()
    return UnigramModel(counts_df, total_tokens or 0, vocab_size)


def _tokenize(texts: pa.StringArray) -> Terms:
    return encode_words(
        pc.ascii_split_whitespace(
            pc.binary_join_element_wise(pc.ascii_lower(texts), _END_TOKEN, " ")
        )
    )
