"""Text scoring with prediction by partial matching (PPM; Cleary and Witten 1984, with Moffat's escape method C).

Each byte is predicted from its longest context. If it was never seen in that context, the model encodes an escape
and backs off to the next shorter context, excluding the bytes that the longer one already ruled out. Below the empty
context, it falls back to a uniform distribution over all 256 symbols.

The context trie is stored as a table with one row per edge, so it does not need to fit on a single machine. Each
edge is packed into an integer key: a leading 1, then the context bytes, then the symbol.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    posexplode,
    shiftright,
    when,
)

from casepipe.llm.batches import Terms, get_utf8_buffers, encode_terms
from casepipe.llm.term_sums import TermValues, sum_term_values, count_terms
from casepipe.sources.workspace import materialize

ORDER = 4
MAX_ORDER = 6

# Sentinel bytes that never occur in UTF-8. BOUNDARY marks the end of a text and pads the context before its start.
BOUNDARY = 0xFF
ESCAPE = 0xFE

_SYMBOLS = 256
# Edges with keys below this value have a context of at most one byte, so there are at most 257 * 256 of them.
_FIRST_DEEP_EDGE = _SYMBOLS**3


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie with one row per `edge`, holding its count `n` and log10 probability `log10p`.

    For escape edges, `log10p` includes the renormalization for excluding the context's symbols from the shorter one.
    """

    trie: DataFrame
    order: int
    fold_case: bool

    def term_values(self) -> TermValues:
        """Return a lookup for the `score` of each symbol given its full context."""
        return TermValues(
            partial(_byte_ngrams, self.order, self.fold_case),
            self._seen(),
            self._look_up,
        )

    def _seen(self) -> DataFrame:
        leaves_df = self.trie.filter(
            col("n").isNotNull() & (col("edge") >= _depth_marker(self.order))
        )
        return leaves_df.select(
            (col("edge") - _depth_marker(self.order)).alias("term"),
            "n",
            col("log10p").alias("score"),
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        """Add a `score` to each row. Only n-grams not seen in training require backoff through the trie."""
        seen_df = self._seen().drop("n")
        unseen_df = df.select("term").distinct().join(seen_df, "term", "anti")
        return df.join(seen_df.union(materialize(self._walk(unseen_df))), "term")

    def _walk(self, ngrams_df: DataFrame) -> DataFrame:
        """Score each n-gram as its symbol's `log10p` in the longest matching context plus the escapes to reach it."""
        ngram = col("term")
        depths = range(self.order + 1)
        escape_ngram = ngram - ngram % _SYMBOLS + ESCAPE
        edge_keys = [
            _edge_key(term, depth) for depth in depths for term in (ngram, escape_ngram)
        ]
        keys_df = ngrams_df.select(
            "term", posexplode(array(*edge_keys)).alias("step", "edge")
        )
        is_deep = col("edge") >= _FIRST_DEEP_EDGE
        shallow_df = keys_df.filter(~is_deep).join(
            broadcast(self.trie.filter(~is_deep)), "edge", "left"
        )
        joined_df = shallow_df.union(keys_df.filter(is_deep).join(self.trie, "edge"))
        log_probs = [
            F.max(when(col("step") == step, col("log10p")))
            for step in range(len(edge_keys))
        ]

        score = lit(-math.log10(_SYMBOLS))
        for symbol_log_prob, escape_log_prob in zip(
            log_probs[::2], log_probs[1::2], strict=True
        ):
            score = coalesce(
                symbol_log_prob, coalesce(escape_log_prob, lit(0.0)) + score
            )
        return joined_df.groupBy("term").agg(score.alias("score"))


def fit_ppm(docs: DataFrame, order: int = ORDER, fold_case: bool = False) -> PpmModel:
    """Fit a PPM model by counting each byte in contexts of up to `order` bytes. `fold_case` lowercases A-Z.

    Duplicate rows are counted each time. Empty input produces a uniform distribution over symbols.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    ngram = col("term")
    edge_keys = [_edge_key(ngram, depth) for depth in range(order + 1)]
    backoff_keys = [lit(None).cast("long"), *edge_keys[:-1]]
    key_pairs = arrays_zip(
        array(*edge_keys).alias("edge"), array(*backoff_keys).alias("shorter")
    )
    ngrams_df = count_terms(docs, partial(_byte_ngrams, order, fold_case), "long")
    counts_df = (
        ngrams_df.select(inline(key_pairs), "n")
        .groupBy("edge", "shorter")
        .agg(F.sum("n").alias("n"))
    )

    # A context has at most 256 symbols and is the suffix of at most 256 longer contexts, so there are no hot keys.
    weight = F.sum(col("n") + 1).over(Window.partitionBy("context"))
    edges_df = materialize(
        counts_df.withColumn("context", shiftright("edge", 8)).withColumn(
            "weight", weight
        )
    )
    symbol_prob = col("n") / col("weight")
    backoff_df = edges_df.select(
        col("edge").alias("shorter"), symbol_prob.alias("shorter_share")
    )
    excluded_mass = F.sum(coalesce("shorter_share", lit(1 / _SYMBOLS)))
    escapes_df = (
        edges_df.join(backoff_df, "shorter", "left")
        .groupBy((col("context") * _SYMBOLS + ESCAPE).alias("edge"))
        .agg(log10(count("*") / F.max("weight") / (1 - excluded_mass)).alias("log10p"))
    )
    symbols_df = edges_df.select("edge", "n", log10(symbol_prob).alias("log10p"))
    return PpmModel(
        materialize(symbols_df.unionByName(escapes_df, allowMissingColumns=True)),
        order,
        fold_case,
    )


def compute_code_lengths(docs: DataFrame, model: PpmModel) -> DataFrame:
    """Return each row's `doc_id`, log10 probability `score` and code length in `bits`.

    Scores include the end-of-text marker. For an empty or null text, only that marker is scored.
    """
    scores_df = sum_term_values(docs.select("doc_id", "text"), model.term_values())
    return scores_df.withColumn("bits", -col("score") * math.log2(10))


def _depth_marker(depth: int) -> int:
    return _SYMBOLS ** (depth + 1)


def _edge_key(ngram: Column, depth: int) -> Column:
    """Return the edge key for the n-gram's symbol and the last `depth` bytes of its context."""
    return ngram % _depth_marker(depth) + _depth_marker(depth)


def _byte_ngrams(order: int, fold_case: bool, texts: pa.StringArray) -> Terms:
    """Pack each byte and end-of-text marker into an integer n-gram with the `order` bytes that precede it."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts) if fold_case else texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    ngram_bytes = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(order + 1):
        ngram_bytes[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BOUNDARY
    return encode_terms(pa.array(ngram_bytes.view("<i8").ravel()), offsets)
