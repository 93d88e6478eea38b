"""Hand-verifiable test data for the Monday 19 January 2026 run. All names and phone numbers are synthetic."""

from tests.support import day, make_visit

MONDAY = day("2026-01-19")

TABLES = {
    "visits": [
        make_visit(
            1, "2026-01-17 00:00:00", "Manual", "Não", "bia", "Ana", "101 - Loja A"
        ),
        make_visit(2, "2026-01-17 23:59:59", "GPS", None, "bia", "Ana", "101 - Loja A"),
        make_visit(
            3,
            "2026-01-17 10:00",
            "Manual e GPS",
            " NÃO ",
            "Zeca",
            "Bruno",
            "102-Loja-B",
        ),
        make_visit(4, "2026-01-17 11:00", "Manual", "nao", "Érica", "Bruno", "103"),
        make_visit(
            5, "2026-01-17 12:00", "Manual", "Sim", "bia", "Ana", "101 - Loja A"
        ),
        make_visit(6, "2026-01-17 13:00", "Manual", "", "bia", "Ana", "101 - Loja A"),
        make_visit(7, "2026-01-17 09:00", None, "Não", "Lia", "Caio", "SEM CODIGO"),
        make_visit(8, "2026-01-17 09:00", "Manual", "Não", "Rui", "Fantasma", None),
        make_visit(
            9, "2026-01-18 00:00", "Manual", "Não", "Lia", "Caio", "104 - Loja D"
        ),
        make_visit(
            10, "2026-01-19 00:00", "Manual", "Não", "Lia", "Caio", "104 - Loja D"
        ),
        make_visit(
            11, "2026-01-01 10:00", "Manual", "Não", "bia", "Ana", "101 - Loja A"
        ),
        make_visit(12, "2026-01-12 00:00", "Manual", "Não", "bia", "Ana", "102-Loja-B"),
        make_visit(None, "2026-01-13 10:00", "Manual", "Não", "Zeca", "Bruno", "103"),
        make_visit(14, "2026-01-05 10:00", "GPS", "Não", "Noa", "Dora", "101 - Loja A"),
        make_visit(
            15, "2025-12-31 10:00", "Manual", "Não", "bia", "Ana", "101 - Loja A"
        ),
        make_visit(
            16, "2026-01-14 10:00", "Manual", "Não", "Lia", "Caio", "101 - Loja A"
        ),
        make_visit(
            17, "2026-01-06 10:00", "Manual", "Não", "Lia", "Caio", "101 - Loja A"
        ),
    ],
    "area_map": [
        ("Ana", "Trad"),
        ("Bruno", "Trad"),
        ("Caio", "Filial"),
        ("Dora", "Atacado"),
        ("Edu", "Centro Norte"),
        ("Gil", "Merchan"),
        ("Iara", " DIRETORIA "),
    ],
    "leader_phones": [
        ("Ana", "(00) 90000-0001"),
        ("Bruno", "00 3000-0002"),
        ("Caio", "+55 00 90000-0003"),
        ("Gil", "5500900000004"),
        ("Iara", "123"),
    ],
    "holidays": [(day("2026-01-01"),)],
    "customer_groups": [(101, "Grupo Alfa"), (103, "Grupo Fora"), (104, "Grupo Beta")],
    "customers": [(101, 1), (102, 1), (103, 2)],
    "chains": [(1, "Rede Sol"), (2, "Rede Fora")],
    "watch_list": [
        ("Grupo Alfa", "group"),
        ("Grupo Beta", "group"),
        ("Rede Sol", "chain"),
    ],
    "run_dates": [(MONDAY,)],
}

GENERAL_TEXT = """📊 Relatório Merchandising


Aderência ao Roteiro Geral (Ontem 17/01 | Mês 01)

Ontem: 66.7%  |  Mês: 81.8% 🟡

📍 Aderência ao Roteiro por Área (Ontem 17/01 | Mês 01)

- Filial:
Ontem 0.0%  |  Mês 75.0% 🟡

- Trad:
Ontem 75.0%  |  Mês 100.0% ✅

- Não Identificada:
Ontem 100.0%  |  Mês 100.0% ✅

🏪 Grupos/Redes Importantes (Mês 01)

- Grupo Alfa:
Ontem 50.0%  |  Mês 60.0% ❌

- Grupo Beta:
Ontem —  |  Mês 100.0% ✅

- Rede Sol:
Ontem 66.7%  |  Mês 71.4% 🟡
"""

DIRECTORS_TEXT = """📊 Relatório Merchandising


Aderência ao Roteiro Geral (Semana 12/01 a 17/01 | Mês 01)

Semana Anterior: 87.5%  |  Mês: 81.8% 🟡

📍 Aderência ao Roteiro por Área

- Filial:
Semana 50.0%  |  Mês 75.0% 🟡

- Trad:
Semana 100.0%  |  Mês 100.0% ✅

- Não Identificada:
Semana 100.0%  |  Mês 100.0% ✅

🏪 Grupos Econômicos Importantes (Semana 12/01 a 17/01 | Mês 01)

- Grupo Alfa:
Semana 66.7%  |  Mês 60.0% ❌

- Grupo Beta:
Semana —  |  Mês 100.0% ✅
"""

TRAD_TEXT = """📊 Relatório Merchan - Trad


Aderência ao Roteiro Trad

Ontem: 75.0%  |  Mês: 100.0% ✅

👥 Colaboradores (ordem alfabética)

- bia:
Ontem 50.0%  |  Mês 66.7% ❌

- Zeca:
Ontem 100.0%  |  Mês 200.0% ✅

- Érica:
Ontem 100.0%  |  Mês 100.0% ✅
"""

FILIAL_TEXT = """📊 Relatório Merchan - Filial


Aderência ao Roteiro Filial

Ontem: 0.0%  |  Mês: 75.0% 🟡

👥 Colaboradores (ordem alfabética)

- Lia:
Ontem 0.0%  |  Mês 75.0% 🟡
"""

ATACADO_TEXT = """📊 Relatório Merchan - Atacado


Aderência ao Roteiro Atacado

Ontem: —  |  Mês: 0.0% ❌

👥 Colaboradores (ordem alfabética)

Sem colaboradores com visitas planejadas ontem.
"""

ENVELOPES = [
    (MONDAY, 1, "lider_merchan", "Gil", "+5500900000004", [GENERAL_TEXT]),
    (MONDAY, 2, "diretoria", "Iara", "+123", [DIRECTORS_TEXT]),
    (MONDAY, 3, "lider_area", "Ana", "+5500900000001", [TRAD_TEXT]),
    (MONDAY, 4, "lider_area", "Bruno", "+550030000002", [TRAD_TEXT]),
    (MONDAY, 5, "lider_area", "Caio", "+5500900000003", [FILIAL_TEXT]),
    (MONDAY, 6, "lider_area", "Dora", "", [ATACADO_TEXT]),
]
