"""Small edge-case tables. All data is synthetic and deliberately corrupted.

Values are sampled from short lists, so ties, duplicates, cycles and hot keys are common.
"""

import random
from datetime import timedelta

from tests.support import Visit, parse_timestamp, day

RUN_DATES = [
    (day(text),)
    for text in (
        "2026-02-02",
        "2026-02-18",
        "2026-02-22",
        "2026-02-23",
        "2026-02-23",
        "2026-02-27",
        "2026-03-02",
    )
    + ("2026-03-09", "2026-04-06", "2026-07-01")
]

LEADERS = [
    "Ana",
    "Ana",
    "Ana",
    " Ana",
    "ana",
    "Bruno",
    "Brunu",
    "Caio",
    "Dora\t",
    "Gil",
    "Zeca",
    "",
    " ",
    None,
]
PEOPLE = [
    "bia",
    "bia",
    "bia",
    " bia ",
    "Bia",
    "Zeca",
    "Érica",
    "Érica",
    "erica",
    "Ana",
    "Caio",
    "😀",
    "￮",
]
PEOPLE += ["Rui  Sá", "Rui Sa", "", "\t", None]
CHECKINS = [
    "Manual",
    "Manual",
    "Manual",
    "Manual e GPS",
    "Manual e GPS",
    "manual",
    "Manual ",
    "",
    None,
]
OFF_ROUTE_FLAGS = ["Não"] * 8 + [
    " NÃO ",
    "Não",
    "nao",
    None,
    "Sim",
    "sím ",
    "",
    "N",
    "\tnão",
]
LABELS = [
    "1 - Loja A",
    "1 - Loja A",
    "1-Loja Nova",
    " 002-Loja-B",
    "+3-loja a",
    "4",
    "4 - ",
    "5 - B",
    "5 - x-B",
]
LABELS += [
    "6 - x-b",
    "Loja A",
    "x-B",
    "-5",
    "1.5-Loja Nova",
    "1e3-x",
    "\t7-x",
    "2147483648-B",
    "99999 - Avulsa",
]
LABELS += ["٣-x", "", None, '8 - "A"; b\r\nc\\' + "ç" * 3000]
TIMES = "00:00 00:00:00.000001 00:30 02:30 02:33 02:36:00.000001 04:36:00.000001 12:00 23:59:59".split()
# In the test session's time zone, DST starts on 8 March and skips from 00:00 to 01:00.
DAYS = [
    "2026-01-31",
    "2026-02-01",
    "2026-03-31",
    "2026-04-01",
    "2026-06-30",
    "1969-12-31",
    "0001-01-02",
    "9999-12-31",
]
DAYS += [str(day("2026-02-15") + timedelta(days=offset)) for offset in range(23)]


def tables(seed=7):
    pick = random.Random(seed).choice

    def random_ts():
        return parse_timestamp(f"{pick(DAYS)} {pick(TIMES)}")

    def maybe_null(value):
        return pick([value] * 11 + [None])

    def random_visit(visit_id):
        values = [
            pick(choices)
            for choices in (CHECKINS, OFF_ROUTE_FLAGS, PEOPLE, LEADERS, LABELS)
        ]
        return Visit(
            visit_id, maybe_null(random_ts()), *values, maybe_null(random_ts())
        )

    visits = [random_visit(maybe_null(pick(range(-5, 2500)))) for _ in range(2500)]
    visits += [
        pick(visits)._replace(synced_ts=maybe_null(random_ts())) for _ in range(200)
    ] + [Visit(*[None] * 8)] * 2
    visits += [
        Visit(
            7,
            parse_timestamp("2026-02-21 09:00"),
            "GPS",
            None,
            "Zeca",
            "Bruno",
            "1 - Loja A",
            None,
        )
    ] * 1200
    changes = [
        (
            i,
            random_ts(),
            pick("IUUDX"),
            *random_visit(pick([7, pick(range(2400, 2600))]))[:7],
        )
        for i in range(150)
    ]

    texts = ["Oi", "Oi", "", None, "😀" * 400, "a\n" * 201]
    send_queue = [
        (
            i * 3,
            pick(
                [
                    day("2026-03-07"),
                    day("2026-03-07"),
                    day("2026-03-09"),
                    day("2026-03-10"),
                ]
            ),
            parse_timestamp("2026-03-07 23:00"),
            pick(["lider_area", "diretoria"]),
            pick(["Ana", "Ana", "ana", "Bruno", "Caio", "Dora", "Edu", "Gil"]),
            pick(["", "+1", "+1", "+2"]),
            [pick(texts) for _ in range(pick([0, 1, 1, 2, 2, 3, 3, 3]))],
        )
        for i in range(120)
    ]
    attempt_times = ["2026-03-07 22:59:59", "2026-03-07 23:00"]
    attempt_times += [
        "2026-03-08 00:30",
        "2026-03-08 02:00",
        "2026-03-08 02:00:00.000001",
    ]
    delivery_log = [
        (
            i,
            pick([3, pick(range(130)) * 3, pick(range(130)) * 3]),
            pick([0, 1, 1, 2, 3, 4]),
            parse_timestamp(pick(attempt_times)),
        )
        + (pick([True, False, False, None]), pick(["sem rede", "", None]))
        for i in range(600)
    ]

    areas = [
        "Trad",
        " trad ",
        "Filial",
        "Sul",
        "água",
        "Não Identificada",
        "MERCHAN ",
        "Diretoria",
        "",
        None,
    ]
    phones = [
        "(00) 90000-0001",
        "00900000001",
        "\t+55 00 3000-0002",
        "(55) 00000-0005",
        "+0.1",
    ]
    phones += ["ramal 12", "n/a", "", None]
    unit_names = ["Alfa", "Alfa", " Alfa", "alfa", "Beta", "Sol", " ", "", None]
    boundary_dates = [
        "1900-01-01",
        "2026-02-01",
        "2026-02-17",
        "2026-02-18",
        "2026-03-08",
        "2100-01-01",
    ]
    date_ranges = [
        (start, end) for start in boundary_dates for end in boundary_dates
    ] + [(boundary_dates[1], boundary_dates[4])]
    customer_codes = [1, 1, 2, 3, 4, 5, 9, 10, 11, 12, 99999, 2**40, None]
    return {
        "visits": visits,
        "area_map": [(pick(LEADERS[2:]), pick(areas)) for _ in range(14)]
        + [("Ana", "Trad")] * 3
        + [("Edu", "Norte")]
        + [(None, "merchan"), (" ", "Diretoria"), ("Gil", "Diretoria")],
        "leader_phones": [(pick(LEADERS), pick(phones)) for _ in range(25)],
        "holidays": [(day("2026-02-17"),), (day("2026-02-17"),), (None,)],
        "customer_groups": [
            (pick(customer_codes), pick(unit_names)) for _ in range(25)
        ],
        "customers": [
            (pick(customer_codes), pick([1, 1, 2, 3, 4, None])) for _ in range(20)
        ],
        "chains": [(pick([1, 2, 3, None]), pick(unit_names)) for _ in range(12)],
        "watch_list": [
            ("Alfa", "group"),
            ("Alfa", "group"),
            (" Alfa", "chain"),
            ("Alfa", "chain"),
            ("Sol", "chain"),
        ]
        + [("BETA", "group"), (" ", "group"), ("Beta", "brand")],
        "run_dates": RUN_DATES,
        "date_ranges": [
            (-i, day(start), day(end)) for i, (start, end) in enumerate(date_ranges)
        ],
        "visit_changes": changes + changes[::9],
        "send_queue": send_queue,
        "delivery_log": delivery_log + delivery_log[::7],
    }
