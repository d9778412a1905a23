"""Record linkage to detect patients registered under more than one case ID."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64

from casepipe.functions.codes import municipality_column
from casepipe.functions.dates import utc_date
from casepipe.functions.text import normalize_category
from casepipe.operators.components import connected_components
from casepipe.operators.lookup import LookupJoin
from casepipe.sources.workspace import materialize, materialized

_PERSON_COLUMNS = ("ciudad_municipio", "sexo", "edad", "unidad_medida")
_DATE_COLUMNS = ("fecha_inicio_sintomas", "fecha_de_notificaci_n", "fecha_diagnostico")
_SIGNATURE_COLUMNS = (*_PERSON_COLUMNS, *_DATE_COLUMNS)


def find_duplicate_patient_groups(cases: DataFrame) -> DataFrame:
    """Return each case ID that is linked to another, with its group's minimum ID and size.

    Two rows are linked if they match on municipality, sex, age and at least two of the onset, notification and
    diagnosis dates. Groups are the connected components of the resulting graph.

    Rows that all match each other are linked to their minimum ID instead of pairwise, which gives the same
    components with a linear number of edges.
    """
    candidates = (
        cases.dropna(subset=_PERSON_COLUMNS)
        .dropna(thresh=2, subset=_DATE_COLUMNS)
        .withColumns(
            {
                "ciudad_municipio": municipality_column(),
                "sexo": normalize_category("sexo"),
                **{name: utc_date(name) for name in _DATE_COLUMNS},
            }
        )
    )
    signatures = candidates.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min("id_de_caso").alias("first_id"),
        (F.min("id_de_caso") < F.max("id_de_caso")).alias("is_shared"),
    )
    with materialized(signatures) as signatures:
        members = connected_components(
            _link_exact_matches(candidates, signatures).union(
                _link_partial_matches(signatures)
            )
        )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    enriched = LookupJoin(members, materialize(groups), "component").inner()
    return enriched.select(col("node").alias("id_de_caso"), "group_id", "group_size")


def _with_sort_key(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Add a hash of the key as `sort_key`. Sorting by it first compares one number instead of seven columns."""
    return df.withColumn("sort_key", xxhash64(*key_columns))


def _build_edges(links: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    return links.select(
        col(src_column).alias("a"),
        col(dst_column).alias("b"),
        xxhash64(*_PERSON_COLUMNS).alias("near"),
    )


def _link_exact_matches(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Link rows with identical signatures to their minimum case ID, treating null dates as equal."""
    signature = struct(*_SIGNATURE_COLUMNS)
    shared_signatures = _with_sort_key(
        signatures.filter("is_shared"), _SIGNATURE_COLUMNS
    )
    min_ids = shared_signatures.select(
        "sort_key", "first_id", signature.alias("signature")
    )
    hash_matches = LookupJoin(
        _with_sort_key(candidates, _SIGNATURE_COLUMNS), min_ids, "sort_key"
    ).inner()
    return _build_edges(
        hash_matches.filter(signature == col("signature")), "id_de_caso", "first_id"
    )


def _link_partial_matches(signatures: DataFrame) -> DataFrame:
    """Link signatures that share two dates. Only the third varies, so window size is bounded by the date range."""
    date_pairs = array(
        *(
            struct(
                lit(pair_index).alias("pair"),
                col(first_column).alias("one"),
                col(second_column).alias("other"),
            )
            for pair_index, (first_column, second_column) in enumerate(
                combinations(_DATE_COLUMNS, 2)
            )
        )
    )
    blocking_key = (*_PERSON_COLUMNS, "pair", "one", "other")
    blocks = signatures.select("first_id", *_PERSON_COLUMNS, inline(date_pairs)).dropna(
        subset=["one", "other"]
    )
    min_id = F.min("first_id").over(Window.partitionBy("sort_key", *blocking_key))
    return _build_edges(
        _with_sort_key(blocks, blocking_key).withColumn("smallest", min_id),
        "first_id",
        "smallest",
    )
