"""Declared schemas of the input tables and of the trusted table.

Column names come from the public case dataset, so they are in Spanish. Territory codes are strings to preserve
their leading zeros.
"""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    source: str, available: Collection[str], required: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` if `source` is missing any required columns, listing all of them."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")


def columns(*parts: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by one field per keyword argument."""
    extra_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([field for part in parts for field in part] + extra_fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


CASES = columns(
    id_de_caso=BIGINT,
    fecha_reporte_web=TIMESTAMP,
    fecha_de_notificaci_n=TIMESTAMP,
    departamento=TEXT,
    departamento_nom=TEXT,
    ciudad_municipio=TEXT,
    ciudad_municipio_nom=TEXT,
    edad=INT,
    unidad_medida=INT,
    sexo=TEXT,
    fuente_tipo_contagio=TEXT,
    ubicacion=TEXT,
    estado=TEXT,
    pais_viajo_1_cod=TEXT,
    pais_viajo_1_nom=TEXT,
    recuperado=TEXT,
    fecha_inicio_sintomas=TIMESTAMP,
    fecha_muerte=TIMESTAMP,
    fecha_diagnostico=TIMESTAMP,
    fecha_recuperado=TIMESTAMP,
    tipo_recuperacion=TEXT,
    per_etn_=TEXT,
    nom_grupo_=TEXT,
)

CASE_COLUMNS = tuple(CASES.names)

CASE_DETAIL_COLUMNS = tuple(name for name in CASE_COLUMNS if name != "id_de_caso")

CASE_REVISIONS = columns(
    columns(
        revision_id=BIGINT,
        published_at=TIMESTAMP,
        received_at=TIMESTAMP,
        withdrawn=BOOLEAN,
    ),
    CASES,
)

CSV_RECORDS = columns(record_id=BIGINT, file_id=BIGINT, record_no=INT, record_text=TEXT)

POPULATION = columns(codigo_departamento=TEXT, departamento=TEXT, poblacion=BIGINT)

CAPACITY = columns(id_municipio=BIGINT, municipio=TEXT, camas=INT, camas_uci=INT)

CAPACITY_UPDATES = columns(columns(update_id=BIGINT, updated_at=TIMESTAMP), CAPACITY)

# Case columns that are renamed in the trusted table.
TRUSTED_NAMES = {
    "departamento": "codigo_divipola_departamento",
    "ciudad_municipio": "codigo_divipola_municipio",
    "ciudad_municipio_nom": "nombre_municipio",
}

_TRUSTED_LEADING = columns(
    id_de_caso=BIGINT,
    fecha_reporte_web=TIMESTAMP,
    fecha_reporte_web_date=DATE,
    fecha_de_notificaci_n=TIMESTAMP,
    anio=INT,
    mes=INT,
    dia=INT,
)

TRUSTED_CASES = columns(
    _TRUSTED_LEADING,
    **{
        TRUSTED_NAMES.get(f.name, f.name): f.dataType
        for f in CASES
        if f.name not in _TRUSTED_LEADING.names
    },
)

TRUSTED_POPULATION = columns(
    codigo_departamento=TEXT, departamento_nombre_normalizado=TEXT, poblacion=BIGINT
)

TRUSTED = columns(TRUSTED_CASES, TRUSTED_POPULATION)

TRUSTED_WITH_CAPACITY = columns(
    TRUSTED, municipio_nom=TEXT, fecha_reporte=TIMESTAMP, camas=INT, camas_uci=INT
)
