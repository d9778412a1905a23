"""Small input tables consisting mostly of edge cases. All names and corrupt records are synthetic."""

import csv
import io
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from casepipe.schemas import CASE_COLUMNS
from casepipe.sources import tables
from tests.support import create_arrow_table, parse_utc_timestamp

PLACES = [
    "Bahía",
    "BAHIA",
    " bahía ",
    "Bahi\u0301a",
    "BAHIAS",
    "Peñón",
    "PENON",
    "PEÑONES",
]
EDGE_CASE_PLACES = ["El\nAlto", "Ö", "𝔸", "", " "]

COLUMN_CHOICES = {
    "departamento": ["05", "05", "5", "5 ", "11", "11", "11001", "SD", "X", "", "٥"],
    "departamento_nom": ["NORTE", "Norte ", "SUR", "Súr", "Su\u0301r", ""],
    "ciudad_municipio": [
        "05001",
        "05001",
        "05001",
        "5001",
        " 5001",
        "11001",
        "11002",
        "SD",
        "500A",
        "",
    ],
    "ciudad_municipio_nom": PLACES
    + EDGE_CASE_PLACES
    + [f"VILLA {letter}" for letter in "ABCDEFGHIJKL"],
    "edad": [-1, 0, 9, 10, 35, 35, 35, 79, 80, 120, 121, 999],
    "unidad_medida": [0, 1, 1, 1, 1, 2, 3],
    "sexo": ["F", "F", "M", "f", "F ", ""],
    "fuente_tipo_contagio": ["IMPORTADO", " importado", "COMUNITARIA"],
    "ubicacion": [
        "CASA",
        "HOSPITAL",
        "hospital ",
        "HOSPITAL UCI",
        "Hospital UCI",
        "FALLECIDO",
        "N/A",
    ],
    "estado": [
        "LEVE",
        "leve ",
        "GRAVE",
        "FALLECIDO",
        "FALLECIDO",
        "Fallecido",
        "FALLÉCIDO",
        "",
    ],
    "pais_viajo_1_cod": ["901", "902", "0903"],
    "pais_viajo_1_nom": ["ALFA", "Alfa", "BETA"],
    "recuperado": ["RECUPERADO", "RECUPERADO", "recuperado", "ACTIVO"],
    "tipo_recuperacion": ["PCR", "TIEMPO"],
    "per_etn_": ["1", "6", "6 "],
    "nom_grupo_": [
        'dijo "sí", y\nsalió',
        "a\r\nb",
        "\\",
        '\\"',
        '"',
        " borde ",
        "#",
        ",",
    ],
}

NUMBER_TEXTS = [
    "7",
    " 42 ",
    "+5",
    "-1",
    "007",
    "1.5",
    "1e3",
    "0x1F",
    "4 2",
    "2147483648",
    "9" * 19,
    "n/a",
    "",
]

TIMESTAMP_TEXTS = [
    "2020-03-06T00:00:00.000",
    "2020-03-06T23:59:59.999",
    " 2020-02-29 10:30:00 ",
    "6/3/2020 0:00:00",
    "31/12/2020 23:00:00",
    "2021-02-29 00:00:00",
    "31/4/2020 0:00:00",
    "2020-03-06 24:00:00",
    "2020-03-06T00:00:00",
    "2020-3-6 00:00:00",
    "2020-03-06",
    "",
]


def _maybe_null(rng: random.Random, value, null_rate: float = 0.1):
    return None if rng.random() < null_rate else value


def _make_case(rng: random.Random, case_id: int) -> dict:
    diagnosed_at = parse_utc_timestamp("2020-10-20") + timedelta(
        rng.choice([rng.randrange(120), rng.randrange(66, 80), 119])
    )

    def sample_timestamp(min_days: int, max_days: int, null_rate: float):
        timestamp = diagnosed_at + timedelta(
            rng.randint(min_days, max_days),
            microseconds=rng.choice([0, 0, 86_399_999_999]),
        )
        return _maybe_null(rng, timestamp, null_rate)

    return {
        "id_de_caso": case_id,
        **{
            name: _maybe_null(rng, rng.choice(values))
            for name, values in COLUMN_CHOICES.items()
        },
        "fecha_inicio_sintomas": sample_timestamp(-2, 1, 0.2),
        "fecha_de_notificaci_n": sample_timestamp(-1, 0, 0.1),
        "fecha_diagnostico": sample_timestamp(0, 0, 0.2),
        "fecha_reporte_web": sample_timestamp(-1, 4, 0.2),
        "fecha_muerte": sample_timestamp(-2, 30, 0.6),
        "fecha_recuperado": sample_timestamp(-2, 30, 0.4),
    }


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    with_duplicates = records + rng.choices(records, k=len(records) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _make_revision(rng: random.Random, revision_id: int) -> dict:
    published_at = parse_utc_timestamp("2020-12-20") + timedelta(
        10 * rng.randrange(14), hours=rng.choice([0, 0, 23])
    )
    delay = timedelta(
        seconds=rng.choice([-0.5, 0, 172_800, 172_800.9, 172_801, 4_000_000])
    )
    metadata = {
        "published_at": published_at,
        "received_at": published_at + delay,
        "withdrawn": rng.random() < 0.2,
    }
    case_id = rng.choice([7, rng.randrange(60), rng.randrange(900)])
    return {"revision_id": revision_id, **metadata, **_make_case(rng, case_id)}


def _beds(rng: random.Random, municipality_id: int) -> dict:
    bed_counts = {
        name: _maybe_null(rng, rng.choice([-1, 0, 1, 8]))
        for name in ("camas", "camas_uci")
    }
    return {
        "id_municipio": municipality_id,
        "municipio": _maybe_null(rng, rng.choice(PLACES[:3] + PLACES[5:7])),
        **bed_counts,
    }


def _format_csv_line(values: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _make_csv_file(
    rng: random.Random, column_names: list[str], quoting: int
) -> list[str]:
    def sample_value(name: str) -> str:
        name = name.strip().lower()
        if name.startswith("fecha"):
            return rng.choice(TIMESTAMP_TEXTS)
        return rng.choice(
            NUMBER_TEXTS
            if name in ("id_de_caso", "edad")
            else COLUMN_CHOICES.get(name, ["x"])
        )

    header = _format_csv_line(column_names, quoting)
    records = [
        _format_csv_line([sample_value(name) for name in column_names], quoting)
        for _ in range(30)
    ]
    return [
        header,
        *records,
        records[0],
        header,
        "",
        "1,2",
        records[1] + ",",
        '1,"cut off',
        '1,a"b',
        '1,"a"b',
    ]


def _make_csv_records(rng: random.Random) -> list[dict]:
    column_names = list(CASE_COLUMNS)
    bom_file = _make_csv_file(rng, column_names[::-1], csv.QUOTE_ALL)
    csv_files = [
        _make_csv_file(rng, column_names, csv.QUOTE_MINIMAL),
        ["\ufeff" + bom_file[0], *bom_file[1:]],
        _make_csv_file(
            rng,
            [
                " ID_DE_CASO ",
                "Edad",
                "edad",
                'la "nueva"',
                "otra",
                "otra",
                "fecha_muerte",
            ],
            csv.QUOTE_ALL,
        ),
        [
            "a,b,c,d,e,f",
            "05,2147483648,1.5,2020-03-06 00:00:00,,1",
            "-3,1,2,2020-03-06T00:00:00.000,, 1",
        ],
        ['"id_de_caso,edad', "1,2"],
        [",".join(column_names)],
        ["<html>", "<p>Not found</p>"],
        ["", ""],
        [None, "1,2"],
    ]
    indexed_records = [
        (file_id, n, text)
        for file_id, records in enumerate(csv_files)
        for n, text in enumerate(records)
    ]
    return [
        {
            "record_id": record_id,
            "file_id": file_id,
            "record_no": n,
            "record_text": text,
        }
        for record_id, (file_id, n, text) in enumerate(
            rng.sample(indexed_records, len(indexed_records))
        )
        if text is not None
    ]


def write_tables(
    output_dir: Path, rows_by_table: dict[tables.InputTable, list[dict]]
) -> str:
    """Write all input tables and return the directory. Tables missing from `rows_by_table` are written empty."""
    for table in tables.ALL:
        pq.write_table(
            create_arrow_table(table.schema, rows_by_table.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def write(output_dir: Path, seed: int = 1) -> str:
    """Write the edge-case tables and return the directory."""
    rng = random.Random(seed)
    departments = [
        ("05", 900),
        ("05", 1000),
        ("5", 1200),
        ("11", 0),
        ("SD", None),
        ("99", 50),
        (None, 7),
        ("", 3),
    ]
    updates = [
        {
            "update_id": n,
            "updated_at": parse_utc_timestamp("2020-12-01")
            + timedelta(hours=60 * rng.randrange(20)),
        }
        | _beds(rng, rng.randrange(4, 16))
        for n in rng.sample(range(1000), 80)
    ]
    blank_name_rows = [
        {"id_municipio": 20 + n, "municipio": name, "camas": n}
        for n, name in enumerate([" ", "", "O"])
    ]
    rows_by_table = {
        tables.CASES: _add_duplicates(
            rng,
            [
                _make_case(rng, rng.choice([7, *rng.sample(range(800), 9)]))
                for _ in range(900)
            ],
        ),
        tables.REVISIONS: _add_duplicates(
            rng, [_make_revision(rng, n) for n in rng.sample(range(10_000), 300)]
        ),
        tables.CSV_RECORDS: _make_csv_records(rng),
        tables.POPULATION: [
            {
                "codigo_departamento": code,
                "departamento": rng.choice(["Norte", "", None]),
                "poblacion": population,
            }
            for code, population in departments
        ],
        tables.CAPACITY: [_beds(rng, n) for n in range(12)] + blank_name_rows,
        tables.CAPACITY_UPDATES: _add_duplicates(rng, updates),
    }
    later_cases = [
        _make_case(rng, row["id_de_caso"]) if rng.random() < 0.03 else row
        for row in rows_by_table[tables.CASES][20:]
    ]
    return write_tables(
        output_dir,
        rows_by_table
        | {
            tables.LATER_CASES: later_cases
            + [_make_case(rng, 800 + n) for n in range(20)]
        },
    )
