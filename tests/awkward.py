"""Synthetic source tables sampled from small value pools so that edge cases occur frequently.

The text is deliberately misspelt, padded and corrupted for the tests.
"""

from datetime import datetime
from random import Random

from roadledger import schemas
from tests.builders import LABELS

NAN = float("nan")
MAX_INT = 2**31 - 1

_TEXT_VALUES = [
    *[None, "", " ", "NÃO INFORMADO", "não informado", " NÃO INFORMADO"],
    *[
        "seco",
        "SECO",
        "\tSeco\xa0",
        "molhado",
        "Molhado\u3000",
        "straße",
        "a\r\nb",
        '"q", \\',
    ],
]
_INVALID_COORDINATES = [
    *[None, "NÃO INFORMADO", "não informado", ""],
    *["NaN", "1e999", "-22,5", "0", "1d"],
]
_HIGHWAYS = (
    ["RX100"] * 8
    + ["RX200"] * 3
    + ["rx100", "RX 100", " RX200", "", "SP000", "FORA", None]
)
_VEHICLE_GROUPS = [
    "carro",
    " Sedan",
    "BUS",
    "carga",
    "bitrem",
    "a|b",
    "x=1",
    "",
    " ",
    None,
    "caro",
    "buss",
]

_VALUE_POOLS = {
    "cod_concessionaria": [1] * 6 + [2, 2, 23, 23, 104, None],
    "num_ocorrencia": [*range(1, 130), -5, 5_000_000_000, None, None],
    "cod_status": ["F"] * 20 + ["A", "f", "F ", None],
    "data_ocorrencia": [
        *[20240310, 20261115] * 6,
        *[
            20240309,
            20240303,
            20241103,
            20231231,
            20240101,
            20200101,
            20251116,
            20251117,
            20261116,
        ],
        *[
            20191225,
            20230229,
            20231299,
            20261117,
            20620314,
            240310,
            0,
            -20240310,
            MAX_INT,
            None,
        ],
    ],
    "hora_ocorrencia": [
        *"235900 000100 000400 010400 013000 023000 023500 030100 043000".split() * 2,
        *[
            "23000",
            "0915",
            " 120000\t",
            "120000\n",
            "45",
            "240000",
            "235960",
            "07:45:10",
            "",
            None,
        ],
    ],
    "num_ocorr_concessionaria": [1, 2, None],
    "nome_reduzido_rodovia": _HIGHWAYS,
    "num_km": [10] * 8
    + [11, 11, 12, 12, 13, 15, 20, 20, 0, 35, 50, -1, 9999, MAX_INT, None],
    "qtd_complemento": [None, 0, 0, 0, 5, 50, 500, 975, 1200, -50, MAX_INT],
    "cod_latitude": ["-22.5"] * 8
    + ["-22.51", "-22.505", " -2.252e1 ", "22.5", "-47", "91"] * 2,
    "cod_longitude": ["-47"] * 8
    + ["-47.01", "-46.995", "-47.02", "+47.", "-22.5", "180"] * 2,
    "nome_municipio": [*_TEXT_VALUES[:4], "Alfaville", "alfavile", "BETA", 'G,"a"\nma'],
    "cod_sentido_pista": ["N", "n ", "S", "X", None],
    "desc_local_ocorr_concessionaria": [
        *"faixa 1,FAIXA 2,faixa 3,berma,brema,".split(","),
        None,
    ],
    "desc_perfil_pista": ["em nível", "em ni\u0301vel", "rampa ", None],
    "ind_relatorio_concessionaria": [1] * 20 + [0, 2, None],
    "ind_fora_concessao": [0, None] * 10 + [1, 2],
    "ind_nao_localizado": [0, None] * 10 + [1],
    "cod_causa_provavel": [0, 15, 120, 111, 108, -1, None],
    "desc_cond_meteorol_concessionaria": [
        "sol",
        "Garoa",
        "chuva",
        "ignorado",
        "geada",
        " ",
        None,
    ],
    "desc_cond_visibil_concessionaria": ["bom", "boa", "nula", None],
    "desc_class_acid_concessionaria": [
        "batida",
        "Batida ",
        "capote",
        "outros",
        "batdia",
        None,
    ],
    "desc_tipo_acid_concessionaria": ["traseira", "por trás", "por tras", " ", None],
    "ind_iluminacao": [True, False, None],
    "desc_grupo_veic_concessionaria": _VEHICLE_GROUPS,
    "cod_situacao": [1, 3, 3, 3, 5, 6, 7, 10, 11, 99, None],
    "km": [10, 10, 11, 12, 15, 20, 40, -1, 2000, None],
    "lat": [-22.5, -22.5, -22.51, -22.505, -23.0, NAN, None],
    "lon": [-47.0, -47.0, -47.01, -47.003, None],
    "km_inicial": [
        -3.0,
        0.0,
        10.0,
        10.5,
        12.0,
        12.25,
        20.0,
        30.0,
        40.0,
        5000.0,
        NAN,
        None,
    ],
    "municipio": ["Alfaville", "ALFAVILLE ", "Beta", "", "NÃO INFORMADO", None],
    "reg_adm_sp": ["Norte", "norte", "Sul", " ", None],
    "administracao": ["AGENCIA", "AGENCIA", "agencia", None],
    "extensao": [0.0, 1.5, 2.25, 10.0, NAN, None],
}
for _axis in ("cod_latitude", "cod_longitude"):
    _VALUE_POOLS[_axis] += _INVALID_COORDINATES


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each source table, keyed by table name."""
    rng = Random(seed)

    def generate_rows(schema, count: int, **pools: list) -> list[dict]:
        pools = {**_VALUE_POOLS, **pools}
        base_rows = [
            {name: rng.choice(pools.get(name, _TEXT_VALUES)) for name in schema.names}
            for _ in range(count)
        ]
        case_variants = [
            {**row, name: row[name].swapcase()}
            for row in rng.sample(base_rows, count // 10)
            for name in ("desc_local_nivel1", "desc_pavimento", "regional_der")
            if row.get(name) is not None
        ]
        return (
            base_rows
            + case_variants
            + [dict(row) for row in rng.sample(base_rows, count // 10)]
        )

    segment_highways = [
        "RX 100",
        "RX 100",
        "RX  100",
        "RX 200",
        "RX 300",
        "rx 100",
        " ",
        None,
    ]
    segments = generate_rows(
        schemas.SEGMENTS, 40, rodovia=segment_highways, lote=[1, 10, 112, -3, None]
    )
    for row in segments:
        length = rng.choice([0.0, 0.5, 2.0, 2.0, 8.0, 10.0, -2.0, NAN])
        row["km_final"] = (row["km_inicial"] or 0.0) + length
    segments.append(
        {"rodovia": "RX 200", "km_inicial": 45.0, "km_final": 1e18, "municipio": "Fim"}
    )

    timestamps = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)]
    revised_numbers = [*range(1, 12), 900, None]
    revisions = generate_rows(
        schemas.OCCURRENCES, 150, num_ocorrencia=revised_numbers, num_km=[10]
    )
    revisions = [
        {
            **row,
            "revision_id": revision_id,
            "revised_at": rng.choice(timestamps),
            "is_deleted": rng.random() < 0.2,
        }
        for revision_id, row in enumerate(revisions)
    ]
    return {
        "occurrences": generate_rows(schemas.OCCURRENCES, 700),
        "details": generate_rows(schemas.DETAILS, 400),
        "vehicles": generate_rows(schemas.VEHICLES, 700),
        "victims": generate_rows(schemas.VICTIMS, 500),
        "revisions": revisions + rng.sample(revisions, 20),
        "markers": generate_rows(schemas.MARKERS, 40, rodovia=_HIGHWAYS),
        "segments": segments,
        "labels": LABELS,
    }
