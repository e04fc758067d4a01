"""Schemas for the source and published tables.

Column names and labels are in Portuguese to match the road operators' records and the public
datasets. The published spelling ``meteriologica`` is kept for the same reason.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
STRING = StringType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: list[str]) -> StructType:
    """Select the named fields from ``schema``, in the order of ``names``."""
    return StructType([schema[name] for name in names])


# Composite key of road operator and occurrence number. Uniqueness is expected but not enforced.
KEY = ["cod_concessionaria", "num_ocorrencia"]
# Years are curated independently, so a number reused in another year is a different accident.
YEAR_KEY = ["source_year", *KEY]

_COMMON_FACT_FIELDS = {
    "cod_concessionaria": INT,
    "num_ocorrencia": LONG,
    "cod_status": STRING,
}

OCCURRENCES = struct(
    **_COMMON_FACT_FIELDS,
    data_ocorrencia=INT,
    hora_ocorrencia=STRING,
    num_ocorr_concessionaria=LONG,
    nome_reduzido_rodovia=STRING,
    num_km=INT,
    qtd_complemento=INT,
    cod_latitude=STRING,
    cod_longitude=STRING,
    nome_municipio=STRING,
    cod_sentido_pista=STRING,
    desc_local_ocorr_concessionaria=STRING,
    desc_perfil_pista=STRING,
    desc_tipo_pista=STRING,
    desc_tracado_pista=STRING,
    desc_carac_lindeira=STRING,
    desc_elemento_estradal=STRING,
    desc_local_nivel1=STRING,
    desc_local_nivel2=STRING,
    ind_relatorio_concessionaria=INT,
    ind_fora_concessao=INT,
    ind_nao_localizado=INT,
)

DETAILS = struct(
    **_COMMON_FACT_FIELDS,
    cod_causa_provavel=INT,
    desc_cond_meteorol_concessionaria=STRING,
    desc_cond_visibil_concessionaria=STRING,
    desc_class_acid_concessionaria=STRING,
    desc_tipo_acid_concessionaria=STRING,
    ind_iluminacao=BOOLEAN,
    **{f"desc_detalhe_nivel{level}": STRING for level in range(1, 7)},
    desc_fator_externo=STRING,
    desc_sequencia=STRING,
    desc_sequencia_detalhe=STRING,
    desc_operacional_momento=STRING,
    desc_operacional_momento_detalhe=STRING,
    desc_operacional_pos=STRING,
    desc_operacional_pos_detalhe=STRING,
    desc_cond_meteorol_detalhe=STRING,
    desc_cond_meteorol_detalhe2=STRING,
    desc_pavimento=STRING,
    desc_interferencia=STRING,
    desc_interferencia_detalhe=STRING,
    desc_polo_gerador=STRING,
)

VEHICLES = struct(**_COMMON_FACT_FIELDS, desc_grupo_veic_concessionaria=STRING)

VICTIMS = struct(**_COMMON_FACT_FIELDS, cod_situacao=INT)

REVISIONS = StructType(
    [*struct(revision_id=LONG, revised_at=TIMESTAMP, is_deleted=BOOLEAN), *OCCURRENCES]
)

MARKERS = struct(rodovia=STRING, km=INT, lat=DOUBLE, lon=DOUBLE, lote=STRING)

SEGMENTS = struct(
    rodovia=STRING,
    km_inicial=DOUBLE,
    km_final=DOUBLE,
    municipio=STRING,
    jurisdicao=STRING,
    regional_der=STRING,
    reg_adm_sp=STRING,
    administracao=STRING,
    lote=INT,
    extensao=DOUBLE,
)

LOOKUPS = struct(lookup_name=STRING, raw_value=STRING, canonical=STRING)

MARKER_FILES = struct(file_name=STRING, delivered_at=TIMESTAMP, file_body=STRING)

WORKBOOKS = struct(file_name=STRING, delivered_at=TIMESTAMP, file_body=BINARY)

PUBLISHED = struct(
    id_mits=LONG,
    id_extensao=STRING,
    data=DATE,
    hora=STRING,
    concessionaria=STRING,
    numero_ocorrencia=LONG,
    rodovia=STRING,
    km=DOUBLE,
    rodovia_km=STRING,
    sentido=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    categoria=STRING,
    classe=STRING,
    subclasse=STRING,
    causa_provavel=STRING,
    vitima_ilesa=LONG,
    vitima_leve=LONG,
    vitima_moderada=LONG,
    vitima_grave=LONG,
    vitima_fatal=LONG,
    vitimas_sem_info=LONG,
    feridos=LONG,
    veiculos_envolvidos=STRING,
    municipio=STRING,
    regiao_administrativa=STRING,
    regional_der=STRING,
    jurisdicao=STRING,
    fator_externo=STRING,
    **{f"detalhe_nivel_{level}": STRING for level in range(1, 7)},
    operacional_pos=STRING,
    operacional_pos_detalhe=STRING,
    sequencia=STRING,
    sequencia_detalhe=STRING,
    operacional_momento=STRING,
    operacional_momento_detalhe=STRING,
    visibilidade=STRING,
    condicao_meteriologica=STRING,
    condicao_meteriologica_detalhe=STRING,
    condicao_meteriologica_detalhe_2=STRING,
    pavimento=STRING,
    interferencia=STRING,
    interferencia_detalhe=STRING,
    polo_gerador=STRING,
    iluminacao=STRING,
    tipo_pista=STRING,
    tracado_pista=STRING,
    perfil_pista=STRING,
    caracteristica_lindeira=STRING,
    elemento_estradal=STRING,
    local_ocorrencia=STRING,
    local_nivel_1=STRING,
    local_nivel_2=STRING,
)

CURATED = StructType([*PUBLISHED, *struct(source_year=INT)])

# The public dataset excludes identifiers, the severity category and free text.
OPEN_DATA = select_fields(
    PUBLISHED,
    [
        "data",
        "hora",
        "concessionaria",
        "rodovia",
        "km",
        "sentido",
        "latitude",
        "longitude",
        "classe",
        "subclasse",
        "causa_provavel",
        "vitima_ilesa",
        "vitima_leve",
        "vitima_moderada",
        "vitima_grave",
        "vitima_fatal",
        "vitimas_sem_info",
        "veiculos_envolvidos",
        "visibilidade",
        "condicao_meteriologica",
        "municipio",
        "regiao_administrativa",
        "regional_der",
        "jurisdicao",
    ],
)

# Dashboards show a single injury total, so the detailed victim counts are excluded.
_BI_EXCLUDED_COLUMNS = {
    "vitima_leve",
    "vitima_moderada",
    "vitima_grave",
    "vitimas_sem_info",
}
BI = select_fields(
    PUBLISHED, [name for name in PUBLISHED.names if name not in _BI_EXCLUDED_COLUMNS]
)

SPATIAL = StructType([*PUBLISHED, *struct(geometry=STRING, index=LONG)])
