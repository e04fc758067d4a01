"""Test data builders for the source tables. All names, places and events are fictional."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.sources.tables import SOURCES

UNKNOWN = 1
UNHURT = 3
SLIGHT = 5
MODERATE = 6
SERIOUS = 7
DEAD = 10

_LOOKUPS = {
    "concessionaire": {1: "L01-ALFA", 2: "L10-BETA", 23: "L30-GAMA"},
    "victim": {
        UNKNOWN: "SEMINFO",
        UNHURT: "ILESA",
        SLIGHT: "LEVE",
        MODERATE: "MODERADA",
        SERIOUS: "GRAVE",
        DEAD: "FATAL",
        11: "?",
    },
    "vehicle": {
        "CARRO": "AUTOMÓVEL",
        "SEDAN": "AUTOMÓVEL",
        "BUS": "ÔNIBUS",
        "BITREM": "CARGA DUPLA",
    },
    "direction": {"N": "NORTE", "S": "SUL"},
    "location": {"FAIXA 1": "PISTA", "FAIXA 2": "PISTA", "BERMA": "ACOSTAMENTO"},
    "cause": {0: "NÃO INFORMADO", 15: "OBRAS", 120: "OBRAS", 111: "SONO"},
    "weather": {
        "SOL": "BOA",
        "GAROA": "CHUVA",
        "CHUVA": "CHUVA FORTE",
        "IGNORADO": " NÃO INFORMADO",
    },
    "road_profile": {"EM NÍVEL": "PLANO", "rampa ": "ACLIVE"},
    "visibility": {"BOM": "BOA", "BOA": "BOA"},
    "class": {"BATIDA": "COLISÃO", "CAPOTE": "CAPOTAMENTO", "OUTROS": "NÃO INFORMADO"},
    "subclass": {"TRASEIRA": "COLISÃO-TRASEIRA", "POR TRÁS": "COLISÃO TRASEIRA"},
}


def label(lookup_name: str, raw_value: object, canonical: str) -> dict:
    return {
        "lookup_name": lookup_name,
        "raw_value": str(raw_value),
        "canonical": canonical,
    }


LABELS = [
    label(name, *entry)
    for name, entries in _LOOKUPS.items()
    for entry in entries.items()
]


def make_detail(number: int | None, code: int | None = 1, **columns) -> dict:
    return {
        "cod_concessionaria": code,
        "num_ocorrencia": number,
        "cod_status": "F",
        **columns,
    }


def occurrence(
    number: int | None,
    code: int | None = 1,
    *,
    day: int | None = 20240310,
    time: str | None = "120000",
    highway: str | None = "RX100",
    km: int | None = 12,
    **columns,
) -> dict:
    """Build an in-scope occurrence row."""
    return {
        **make_detail(number, code),
        "data_ocorrencia": day,
        "hora_ocorrencia": time,
        "nome_reduzido_rodovia": highway,
        "num_km": km,
        "ind_relatorio_concessionaria": 1,
        **columns,
    }


def make_coordinates(latitude: object, longitude: object) -> dict:
    """Build the reported latitude and longitude columns."""
    return {"cod_latitude": str(latitude), "cod_longitude": str(longitude)}


def make_accident_tables(occurrences: list[dict]) -> dict:
    """Build source tables with ``occurrences`` and one accident detail row per distinct key."""
    keys = dict.fromkeys(
        (row["num_ocorrencia"], row["cod_concessionaria"]) for row in occurrences
    )
    return {"occurrences": occurrences, "details": [make_detail(*key) for key in keys]}


def make_vehicle(number: int, group: str | None, code: int = 1) -> dict:
    return make_detail(number, code, desc_grupo_veic_concessionaria=group)


def make_victim(number: int, condition: int | None, code: int = 1) -> dict:
    return make_detail(number, code, cod_situacao=condition)


def make_revision(
    revision_id: int, hour: int, row: dict, deleted: bool = False
) -> dict:
    revised_at = datetime(2026, 1, 1, hour)
    return {
        "revision_id": revision_id,
        "revised_at": revised_at,
        "is_deleted": deleted,
        **row,
    }


def make_marker(
    km: int | None, lat: float | None, lon: float | None, highway: str = "RX100"
) -> dict:
    return {"rodovia": highway, "km": km, "lat": lat, "lon": lon, "lote": "01"}


def make_segment(
    start_km: float | None,
    end_km: float | None,
    municipality: str | None = "Alfa",
    **columns,
) -> dict:
    return {
        "rodovia": "RX 100",
        "km_inicial": start_km,
        "km_final": end_km,
        "municipio": municipality,
        **columns,
    }


def make_delivery(file_name: str, body: str | bytes, day: int = 1) -> dict:
    return {
        "file_name": file_name,
        "delivered_at": datetime(2026, 1, day),
        "file_body": body,
    }


def make_workbook(sheets: Mapping[str, str], shared: Iterable[str] = ()) -> bytes:
    """Build an xlsx file from each sheet's ``<row>`` elements and the shared ``<si>`` strings."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in enumerate(sheets)
    )
    sheet_rels = "".join(
        f'<Relationship Id="s{n}" Type="{rels_ns}/worksheet" Target="/xl/worksheets/{n}.xml"/>'
        for n in range(len(sheets))
    )
    strings_rel = (
        f'<Relationship Id="t" Type="{rels_ns}/sharedStrings" Target="strings.xml"/>'
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheet_elements}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": f"<Relationships>{sheet_rels}{strings_rel}</Relationships>",
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{text}</si>' for text in shared)}</sst>",
    }
    for n, rows in enumerate(sheets.values()):
        sheet_data = f"<sheetData>{rows}</sheetData>"
        parts[f"xl/worksheets/{n}.xml"] = (
            f"<worksheet {main_xmlns}>{sheet_data}</worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using ``schema``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts keyed by column name or tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_tables(output_dir: Path, files: int = 1, **rows: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except labels, which default to ``LABELS``."""
    rows.setdefault("labels", LABELS)
    for name, (stored_name, schema) in SOURCES.items():
        path, table_rows = output_dir / f"{stored_name}.parquet", rows.pop(name, [])
        part_paths = (
            [path]
            if files == 1
            else [path / f"{index}.parquet" for index in range(files)]
        )
        for index, part_path in enumerate(part_paths):
            part_path.parent.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(schema, table_rows[index::files]), part_path
            )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(output_dir)
