"""Dropping boilerplate lines by mining their templates, as log parsers do (He, Zhu, Zheng and Lyu 2017).

Lines descend a tree of fixed depth: first by their number of tokens, then by each of their leading tokens. Tokens
with a digit are variable fields from the start. Within a leaf, two lines match if they have the same token at enough
positions; the other positions are the fields of their template, however often each value occurs. Every line is judged
by the lines that match it. This replaces the parser's one-by-one updates of its clusters, so the result does not
depend on the order of the rows, and a template that recurs in a corpus also recurs in any larger one.

A long line does not repeat by chance, so it is a copied passage as soon as two texts have it. One of them keeps it.

Only built-in functions are used, and the mining moves hashes of lines, not lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from casepipe.llm.corpus import bind_once, pack_rows, text_key, text_or_empty
from casepipe.llm.groups import with_group_aggregates
from casepipe.operators.lookup import LookupJoin, broadcast_if_small
from casepipe.operators.ranking import top_per_key
from casepipe.sources.workspace import materialize

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
# Stands for any token with a digit, and is one itself, so it cannot be mistaken for a word.
_NUMBER_PLACEHOLDER = "0"
# Each pass of the search for matches looks this many times as far as the one before.
_CANDIDATE_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class TemplateTreeConfig:
    """A line recurs if `least_texts` different texts have a line of its leaf with `similarity` of its tokens.

    A line of more than `passage_tokens` tokens is a passage.
    """

    least_texts: int = 5
    leading_tokens: int = 3
    similarity: float = 0.7
    passage_tokens: int = 50


def strip_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Per row: `doc_id`, the `text` without the lines of recurring templates, `n_lines` and `n_dropped`.

    Lines end at line feeds, and those that stay are not changed. Blank lines always stay. Identical texts count as
    one, so copies of a document do not erase each other; neither do repeats within one text. A text may lose all its
    lines and become empty. A null text stays null and, like an empty one, has one blank line.

    A passage that several texts have word for word, but too few to make it boilerplate, stays only in the text with
    the smallest `doc_id`. Null ids come last, and the hash of the text decides between equal ones.
    """
    marked = _mark_dropped_lines(docs.select("doc_id", "text"), tree)
    return marked.select(
        "row.doc_id",
        _stripped_text().alias("text"),
        size(split(coalesce("row.text", lit("")), "\n")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
    )


def without_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """All rows and columns, with `text` as `strip_recurring_lines` leaves it."""
    return (
        _mark_dropped_lines(docs, tree)
        .select(col("row").withField("text", _stripped_text()).alias("row"))
        .select("row.*")
    )


def _stripped_text() -> Column:
    def joined(lines: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(staying, lambda number: lines[number]), "\n")

    return when(isnull("dropped"), col("row.text")).otherwise(
        bind_once(split("row.text", "\n"), joined)
    )


def _mark_dropped_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each `row` with the numbers of its `dropped` lines, null if there are none."""
    lines = materialize(_parse_lines(docs, tree))
    example = F.min(struct("text_key", "number")).alias("example")
    forms = materialize(
        lines.groupBy("leaf", "form").agg(
            count_distinct("text_key").alias("texts"), example
        )
    )
    recurs = col("texts") >= tree.least_texts

    profiles = materialize(_build_match_profiles(docs, forms, tree))
    doomed = reduce(
        DataFrame.union,
        _find_rare_template_variants(lines, profiles, tree),
        forms.filter(recurs).select("form"),
    )

    found = (
        LookupJoin(lines, materialize(doomed), "form")
        .matched()
        .unionByName(_duplicate_passages(lines))
    )
    dropped = materialize(
        found.groupBy("text_key").agg(collect_set("number").alias("dropped"))
    )
    return LookupJoin(pack_rows(docs, text_key()), dropped, "text_key").left()


def _duplicate_passages(lines: DataFrame) -> DataFrame:
    """The lines whose `passage` an earlier text has."""
    passages = lines.filter(isnotnull("passage"))
    first = F.min(struct(isnull("doc_id"), "doc_id", "text_key"))["text_key"].alias(
        "first"
    )
    is_shared = (F.min("text_key") != F.max("text_key")).alias("is_shared")
    shared = materialize(
        passages.groupBy("passage")
        .agg(first, is_shared)
        .filter("is_shared")
        .drop("is_shared")
    )
    return (
        LookupJoin(passages, shared, "passage")
        .inner()
        .filter(col("text_key") != col("first"))
        .drop("first")
    )


def _normalize_whitespace(line: Column) -> Column:
    return replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))


def _split(spaced: Column) -> Column:
    return array_remove(split(spaced, " "), "")


def _masked_tokens(line: Column) -> Column:
    """The line's tokens with numbers masked, unless it is mostly numbers and would lose its identity."""

    def with_masks(spaced: Column) -> Column:
        def unless_mostly_masked(masked: Column) -> Column:
            has_words = 2 * size(array_remove(masked, _NUMBER_PLACEHOLDER)) >= size(
                masked
            )
            return when(has_words, masked).otherwise(_split(spaced))

        masked = bind_once(
            _split(regexp_replace(spaced, _TOKEN_WITH_DIGIT, _NUMBER_PLACEHOLDER)),
            unless_mostly_masked,
        )
        return when(spaced.rlike("[0-9]"), masked).otherwise(_split(spaced))

    return bind_once(_normalize_whitespace(line), with_masks)


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each line that is not blank, with hashes of its path to a `leaf` and of its whole masked `form`.

    A long line also has a hash of its unmasked tokens, as `passage`.
    """
    texts = docs.select("doc_id", text_key(), "text")
    lines = texts.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("number", "line")
    )
    tokenized = lines.filter(col("line").rlike(r"[^ \t\r]")).withColumn(
        "tokens", _masked_tokens(col("line"))
    )
    leaf = xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens))
    verbatim = unhex(md5(array_join(_split(_normalize_whitespace(col("line"))), " ")))
    passage = when(size("tokens") > tree.passage_tokens, verbatim).alias("passage")
    form = xxhash64("tokens").alias("form")
    return tokenized.select(
        "doc_id", "text_key", "number", leaf.alias("leaf"), form, passage
    )


def _build_match_profiles(
    docs: DataFrame, forms: DataFrame, tree: TemplateTreeConfig
) -> DataFrame:
    """Each `form` that may match another, with the `marks` that it shares, of which a match has `needed`.

    A mark is a token at a position of a leaf. Two forms that match have one of their `rarest` marks in common, and
    none of those is in more than `crowd` forms. A leaf with too few texts can hold nothing that recurs.
    """
    busy = with_group_aggregates(forms, "leaf", in_leaf=F.sum("texts")).filter(
        col("in_leaf") >= tree.least_texts
    )
    wanted = collect_list(struct("leaf", "form", "texts", "example.number")).alias(
        "wanted"
    )
    examples = materialize(busy.groupBy("example.text_key").agg(wanted))

    def picked(lines: Column) -> Column:
        return transform(
            "wanted", lambda form: form.withField("line", lines[form.number])
        )

    texts = LookupJoin(docs.select(text_key(), "text"), examples, "text_key").inner()
    lines = texts.select(
        inline(bind_once(split(text_or_empty(), "\n"), picked))
    ).distinct()
    tokens = lines.withColumn("tokens", _masked_tokens(col("line"))).withColumn(
        "length", size("tokens")
    )
    tokens = tokens.select(
        "leaf",
        "form",
        "texts",
        "length",
        posexplode_outer("tokens").alias("position", "token"),
    )
    marks = materialize(
        tokens.select(
            "form",
            "texts",
            "length",
            xxhash64("leaf", "position", "token").alias("mark"),
        )
    )

    shared = with_group_aggregates(marks, "mark", forms=count("*")).filter(
        col("forms") > 1
    )
    # The margin keeps rounding from asking for one more token.
    needed = greatest(ceil(col("length") * (tree.similarity - 1e-12)), lit(1)).alias(
        "needed"
    )
    by_rarity = sort_array(collect_list(struct("forms", "mark"))).alias("by_rarity")
    profiles = shared.groupBy("form", "texts", needed).agg(
        by_rarity, F.sum("forms").alias("typicality")
    )
    spare = size("by_rarity") - col("needed").cast("int")
    return profiles.filter(spare >= 0).select(
        "form",
        "texts",
        "needed",
        "typicality",
        col("by_rarity.mark").alias("marks"),
        F.slice("by_rarity.mark", 1, spare + 1).alias("rarest"),
        get("by_rarity.forms", spare).alias("crowd"),
    )


def _find_rare_template_variants(
    lines: DataFrame, profiles: DataFrame, tree: TemplateTreeConfig
) -> Iterator[DataFrame]:
    """Pass by pass, each `form` that is in too few texts by itself, but in enough together with its matches.

    A form first meets only the most typical forms under each of its rarest marks, which settles a large template
    without pairing all its fillings. The search widens until each form has enough texts or has met every candidate.
    """
    undecided = profiles.filter(col("texts") < tree.least_texts)
    uses = LookupJoin(lines, undecided.select("form"), "form").matched()
    holders = uses.groupBy("form").agg(collect_set("text_key").alias("holders"))
    facts = struct("marks", "needed", "texts", "holders").alias("own")
    own = broadcast_if_small(
        materialize(profiles.join(holders, "form", "left").select("form", facts))
    )
    others = own.toDF("candidate", "other")
    mark = explode("rarest").alias("mark")
    index = profiles.select(col("form").alias("candidate"), "texts", "typicality", mark)

    reach = tree.least_texts
    while not undecided.isEmpty():
        probes = undecided.select("form", mark)
        probed = LookupJoin(index, probes.select("mark").distinct(), "mark").matched()
        met = top_per_key(
            probed,
            ["mark"],
            [desc("texts"), desc("typicality"), col("candidate")],
            reach,
            "place",
        )
        pairs = probes.join(met, "mark").select("form", "candidate").distinct()
        compared = pairs.join(others, "candidate").join(own, "form")
        matches = compared.filter(
            size(array_intersect("own.marks", "other.marks")) >= col("own.needed")
        )
        # A form that recurs by itself has no list of holders: its number of texts is enough.
        held = matches.withColumn(
            "holder", explode_outer(array_union("own.holders", "other.holders"))
        )
        texts = greatest(count_distinct("holder"), F.max("other.texts")).alias("texts")
        found = materialize(
            held.groupBy("form")
            .agg(texts)
            .filter(col("texts") >= tree.least_texts)
            .select("form")
        )
        yield found
        undecided = undecided.filter(col("crowd") > reach).join(found, "form", "anti")
        reach *= _CANDIDATE_GROWTH_FACTOR
