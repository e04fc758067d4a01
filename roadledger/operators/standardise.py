"""Standardise the operators' raw data to the published column names, labels and formats.

Each step processes whichever of its source columns are present, so occurrences and details can be
standardised separately before they are joined, or together afterwards.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.functions.temporal import calendar_day, time_of_day
from roadledger.functions.text import clean, lighting_label
from roadledger.operators.evaluation import compute_once
from roadledger.operators.lookups import Lookups, Recoding

# Source-to-published name mappings for columns that are not harmonised by a lookup.
IDENTIFIER_COLUMNS = {
    "num_ocorrencia": "id_mits",
    "num_ocorr_concessionaria": "numero_ocorrencia",
    "nome_reduzido_rodovia": "rodovia",
}
FREE_TEXT_COLUMNS = {
    "desc_fator_externo": "fator_externo",
    **{f"desc_detalhe_nivel{level}": f"detalhe_nivel_{level}" for level in range(1, 7)},
    "desc_operacional_pos": "operacional_pos",
    "desc_operacional_pos_detalhe": "operacional_pos_detalhe",
    "desc_sequencia": "sequencia",
    "desc_sequencia_detalhe": "sequencia_detalhe",
    "desc_operacional_momento": "operacional_momento",
    "desc_operacional_momento_detalhe": "operacional_momento_detalhe",
    "desc_cond_meteorol_detalhe": "condicao_meteriologica_detalhe",
    "desc_cond_meteorol_detalhe2": "condicao_meteriologica_detalhe_2",
    "desc_pavimento": "pavimento",
    "desc_interferencia": "interferencia",
    "desc_interferencia_detalhe": "interferencia_detalhe",
    "desc_polo_gerador": "polo_gerador",
    "desc_tipo_pista": "tipo_pista",
    "desc_tracado_pista": "tracado_pista",
    "desc_carac_lindeira": "caracteristica_lindeira",
    "desc_elemento_estradal": "elemento_estradal",
    "desc_local_nivel1": "local_nivel_1",
    "desc_local_nivel2": "local_nivel_2",
}

# The source column of each lookup.
LOOKUP_COLUMNS = {
    "concessionaire": "cod_concessionaria",
    "cause": "cod_causa_provavel",
    "direction": "cod_sentido_pista",
    "location": "desc_local_ocorr_concessionaria",
    "road_profile": "desc_perfil_pista",
    "weather": "desc_cond_meteorol_concessionaria",
    "visibility": "desc_cond_visibil_concessionaria",
    "class": "desc_class_acid_concessionaria",
    "subclass": "desc_tipo_acid_concessionaria",
    "vehicle": "desc_grupo_veic_concessionaria",
    "victim": "cod_situacao",
}
# Lookups keyed by integer code. All others are keyed by text.
CODE_LOOKUPS = ["concessionaire", "cause", "victim"]
# The published column of each accident-level lookup.
LABEL_COLUMNS = {
    "concessionaire": "concessionaria",
    "cause": "causa_provavel",
    "direction": "sentido",
    "location": "local_ocorrencia",
    "road_profile": "perfil_pista",
    "weather": "condicao_meteriologica",
    "visibility": "visibilidade",
    "class": "classe",
    "subclass": "subclasse",
}
# Source-to-published name mapping for columns that are parsed or repaired.
CONVERTED_COLUMNS = {
    "data_ocorrencia": "data",
    "hora_ocorrencia": "hora",
    "cod_latitude": "latitude",
    "cod_longitude": "longitude",
    "nome_municipio": "municipio",
    "ind_iluminacao": "iluminacao",
}
PUBLISHED_NAMES = {
    **IDENTIFIER_COLUMNS,
    **CONVERTED_COLUMNS,
    **FREE_TEXT_COLUMNS,
    **{LOOKUP_COLUMNS[lookup]: name for lookup, name in LABEL_COLUMNS.items()},
}

# The JVM only JIT-compiles methods of up to 8,000 bytes. Cleaning one column takes several hundred.
_COLUMNS_PER_CODEGEN_METHOD = 6


def rename_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename source columns to their published names, also retaining the originals in ``keep``.

    A published column added by an earlier step takes precedence over its source column.
    """
    existing_cols = set(df.columns)
    source_cols = [source for source in PUBLISHED_NAMES if source in existing_cols]
    renamed_cols = {PUBLISHED_NAMES[source]: col(source) for source in source_cols}
    new_cols = {
        name: column
        for name, column in renamed_cols.items()
        if name not in existing_cols
    }
    return df.withColumns(new_cols).drop(
        *(source for source in source_cols if source not in keep)
    )


def _add_cleaned_columns(
    df: DataFrame, target_to_source: Mapping[str, str]
) -> DataFrame:
    """Set each target column to the cleaned value of its source column.

    A generator before each batch of columns splits Spark's generated method, which would otherwise
    be too large for the JVM to JIT-compile.
    """
    output_cols = dict.fromkeys([*df.columns, *target_to_source])
    for batch in map(
        dict, batched(target_to_source.items(), _COLUMNS_PER_CODEGEN_METHOD)
    ):
        df = compute_once(df, *batch.values())
        df = df.withColumns(
            {target: clean(col(source)) for target, source in batch.items()}
        )
    return df.select(*output_cols)


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean the given text columns in place."""
    return _add_cleaned_columns(df, {name: name for name in columns})


def standardise_text(df: DataFrame) -> DataFrame:
    """Add a cleaned copy of each free-text column under its published name."""
    existing_cols = set(df.columns)
    target_to_source = {
        target: source
        for source, target in FREE_TEXT_COLUMNS.items()
        if source in existing_cols
    }
    return _add_cleaned_columns(df, target_to_source)


def parse_date_time(df: DataFrame, pad_times: bool = False) -> DataFrame:
    """Parse the date into ``data`` and the time into ``hora``. Invalid values become null."""
    return df.withColumns(
        {
            "data": calendar_day(col("data_ocorrencia")),
            "hora": time_of_day(col("hora_ocorrencia"), pad_times),
        }
    )


def label_recoding(lookup: str, keep_miss: bool = True) -> Recoding:
    """Build the recoding for a ``LABEL_COLUMNS`` lookup, matching on raw codes or cleaned text."""
    source_col = col(LOOKUP_COLUMNS[lookup])
    return Recoding(
        lookup, source_col if lookup in CODE_LOOKUPS else clean(source_col), keep_miss
    )


def harmonise_labels(
    df: DataFrame, lookups: Lookups, skip: Sequence[str] = ()
) -> DataFrame:
    """Add the published label columns, using the lookup values without further cleaning.

    Source columns in ``skip`` get no label. Dropping a label afterwards would not avoid its join.
    """
    source_cols = set(df.columns) - set(skip)
    if "ind_iluminacao" in source_cols:
        df = df.withColumn("iluminacao", lighting_label(col("ind_iluminacao")))
    recodings = {
        name: label_recoding(lookup)
        for lookup, name in LABEL_COLUMNS.items()
        if LOOKUP_COLUMNS[lookup] in source_cols
    }
    return lookups.recode(df, recodings)
