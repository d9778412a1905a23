"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg 1972), in built-in functions only.

Texts are cut into blocks of a fixed size. Sorting brings equal blocks together, and they all get one integer name.
Adjacent names then form pairs, which are named in the same way, until one name is left of each text. Names come
from comparing content, never from a hash, so different texts cannot collide. The text is shuffled once; every later
level moves only numbers, and half as many as the one before.
"""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from casepipe.llm.corpus import bind_once, text_or_empty
from casepipe.llm.groups import with_group_aggregates
from casepipe.sources.workspace import materialize, materialized

BLOCK_BYTES = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A text has fewer than 2**31 bytes.
_MAX_LEVELS = 32


def find_exact_duplicates(
    docs: DataFrame, ignored: str = WHITE_SPACE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group the rows whose texts are identical once the `ignored` characters are deleted.

    Returns, for every row, `doc_id`, the `keep_id` of the row that stays, `group_size`, `kept` and the `text_sha256`
    of the text without those characters. The row with most code points stays, then that with the smallest id; rows
    without an id come last, and of repeated rows exactly one is kept. Null, empty and blank texts form one group.
    """
    with ExitStack() as scratch:
        blocks = scratch.enter_context(
            materialized(_blocks(docs, ignored, block_bytes))
        )
        rows = blocks.filter("at = 0").select(
            "row", "doc_id", "code_points", "text_sha256"
        )
        rows = materialize(rows.join(_assign_content_ids(blocks, scratch), "row"))
    precedence = struct(-col("code_points"), isnull("doc_id"), "doc_id", "row")
    return with_group_aggregates(
        rows, "identity", best=F.min(precedence), group_size=count("*")
    ).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("best.row") == col("row")).alias("kept"),
        "text_sha256",
    )


def _blocks(docs: DataFrame, ignored: str, block_bytes: int) -> DataFrame:
    """The `content` of block number `at`, of `parts`, of each `row`, with a `place` that no other block has."""
    stripped = reduce(
        lambda text, character: replace(text, lit(character)), ignored, text_or_empty()
    )
    texts = docs.select(
        "doc_id",
        length(text_or_empty()).alias("code_points"),
        stripped.cast("binary").alias("data"),
    )
    facts = {
        "row": monotonically_increasing_id(),
        "text_sha256": sha2("data", 256),
        "parts": greatest(ceil(length("data") / block_bytes), lit(1)).cast("int"),
    }

    def cut(data: Column) -> Column:
        numbers = sequence(lit(0), col("parts") - 1)
        return transform(
            numbers, lambda at: substring(data, at * block_bytes + 1, block_bytes)
        )

    blocks = posexplode(bind_once(col("data"), cut)).alias("at", "content")
    return _with_position_ids(
        texts.withColumns(facts).select("doc_id", "code_points", *facts, blocks)
    )


def _with_position_ids(items: DataFrame) -> DataFrame:
    """Number the items. The numbers are only fixed once they are stored, which callers do next."""
    return items.withColumn("place", monotonically_increasing_id())


def _assign_content_ids(blocks: DataFrame, scratch: ExitStack) -> DataFrame:
    """Each `row` with an `identity` that exactly the rows with the same blocks share."""
    items = blocks.select("row", "at", "parts", "content", "place")
    finished = []
    most_parts = blocks.agg(F.max("parts")).first()[0] or 1
    for level in range((most_parts - 1).bit_length() + 1):
        pairs = scratch.enter_context(materialized(_label_and_pair_items(items)))
        identity = col("content.left") * _MAX_LEVELS + level
        finished.append(pairs.filter("whole").select("row", identity.alias("identity")))
        items = pairs.filter("NOT whole")
    return reduce(DataFrame.union, finished)


def _label_and_pair_items(items: DataFrame) -> DataFrame:
    """Name each item after the first place with its content, and make adjacent names the next level's items."""
    named = with_group_aggregates(items, "content", name=F.min("place"))
    left, right = (F.max(when(col("at") % 2 == side, col("name"))) for side in (0, 1))
    pairs = named.groupBy("row", shiftright("at", 1).alias("at")).agg(
        struct(left.alias("left"), coalesce(right, lit(-1)).alias("right")).alias(
            "content"
        ),
        shiftright(F.max("parts") + 1, 1).alias("parts"),
        (F.max("parts") == 1).alias("whole"),
    )
    return _with_position_ids(pairs)
