"""Filters for in-scope source rows. Comparisons are exact: neither ``f`` nor ``'F '`` is final."""

from pyspark.sql import Column
from pyspark.sql.functions import col

FINAL_STATUS = "F"
# Placeholders that control rooms enter for events outside their highway network.
PLACEHOLDER_HIGHWAYS = ["SP000", "FORA"]


def has_key() -> Column:
    """Check that both columns of the composite key are non-null."""
    return col("cod_concessionaria").isNotNull() & col("num_ocorrencia").isNotNull()


def is_final() -> Column:
    """Check that the row's own status is final."""
    return col("cod_status") == FINAL_STATUS


def is_reportable() -> Column:
    """Check that the operator is required to report the occurrence."""
    return col("ind_relatorio_concessionaria") == 1


def _is_unset(flag: str) -> Column:
    return col(flag).isNull() | (col(flag) == 0)


def is_inside_concession() -> Column:
    """Check that the occurrence is not flagged as outside the concession."""
    return _is_unset("ind_fora_concessao")


def is_located() -> Column:
    """Check that the occurrence is not flagged as one the crew could not locate."""
    return _is_unset("ind_nao_localizado")


def flags_allow_publication() -> Column:
    """Check that the occurrence is reportable, inside the concession and located."""
    return is_reportable() & is_inside_concession() & is_located()


def is_on_highway() -> Column:
    """Check that the occurrence has a non-placeholder highway."""
    return ~col("nome_reduzido_rodovia").isin(PLACEHOLDER_HIGHWAYS)


def in_scope() -> Column:
    """Check that the occurrence passes every publication filter except the date filter."""
    return is_final() & flags_allow_publication() & is_on_highway()
