"""Generators for small random tables with a high proportion of edge cases.

Values are drawn from small pools, so ties, duplicate keys and boundary timestamps are common. The
data is skewed: one workflow has over a third of the activities. All text, including malformed
text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from caseledger.operators import rollup
from caseledger.schemas import (
    HISTORY,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    TEXT,
    TIMESTAMP_NTZ,
)
from tests.builders import at

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

BOUNDARY_TIMES = [
    at(day)
    for day in (
        "2025-01-01 2025-03-01 2025-03-09T02:30 2025-06-01 2025-10-01 2025-10-17 2025-11-02T01:30 "
        "2025-12-16 2026-01-15 2026-02-14"
    ).split()
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (
        0,
        0,
        0,
        1e-6,
        -1e-6,
        0.5,
        60,
        60.000001,
        120,
        1800,
        1800.000001,
        3600,
    )
] + [timedelta(days=days) for days in (2, -2, -7, -8, -30, -31, -90, -91)]
PLACEHOLDER_TIMES = [
    None,
    None,
    at("0001-01-01"),
    at("1753-01-01"),
    at("1899-12-31T23:59:59.999999"),
    at("1900-01-01"),
    at("1969-12-31T23:59:59.5"),
    at("2205-03-10"),
]
EVENT_CODES = ["$CT", "$EP", "AEDP", "PRZ", "PUB"] * 4 + [
    None,
    *(
        "",
        "$ct",
        "$EP ",
        " $CT",
        "aedp  ",
        "$CT\t",
        "$CT\n",
        "ÁEDP",
        "A>B",
        "it's",
        "${x}",
        "\\",
    ),
]
NOTES = ["Ver prazo", "ver PRAZO", "Ver prazo", "Falta assinatura do cliente"] * 2 + [
    None,
    *("", " ", "NA", "null", " NA", "a\r\x00\nb", "a\rb\r\n", '"x", \\"', "é 😀\x7f\t"),
    "\x01=1+1",
    "longa nota " * 4000,
]
CASE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, HIGHEST_ID]
WORKFLOW_IDS = [None, None, 0, 1, 2, 3, 7, 20, LOWEST_ID]
PERSON_IDS = [None, 0, 1, 1, 1, 2, 3, -4, HIGHEST_ID]
WORK_GROUPS = [10, 10, 20, 40, 70, 30, None]
LABEL_IDS = [None, None, 1, 2, 3, 4, 99]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    ids = [LOWEST_ID, *range(-3, 600), HIGHEST_ID]
    activities = [
        _random_activity(rng, activity_id) for activity_id in rng.sample(ids, len(ids))
    ]
    labels = [(1, "Feita"), (2, None), (3, ""), (4, 'N/A\r\n"sic"')]
    stored = _random_history_lines(rng, activities, 400, blanks=True)
    extracted = _random_history_lines(rng, activities[:60], 300, blanks=False)
    stored.append({"line_no": 400, "id_tramitacao": 900, "texto": "😀" * 16_384})
    stored += [{**row, "line_no": -n} for n, row in enumerate(extracted[:40], 1)]
    return {
        "tramitacao": activities,
        "cad_processo": [
            (1, 10),
            (9, 50),
            *((case, rng.choice(WORK_GROUPS)) for case in CASE_IDS[2:]),
        ],
        "tramitacao_situacao": labels,
        "tramitacao_motivo": labels,
        "stored_history": stored,
        "extract_rows": [
            {**row, "run_id": rng.choice([-1, 0, 4, 9])} for row in extracted
        ],
        "csv_files": [(n - 3, f"{n}.csv", _random_csv_file(rng)) for n in range(120)],
        "refresh_runs": [_random_run(rng, run_id) for run_id in range(-1, 13)],
        "activity_changes": _random_changes(rng, ids),
        "activity_attachments": [_random_attachment(rng, n) for n in range(40)],
        "court_holidays": [_random_holiday(rng, n) for n in range(150)],
    }


def _random_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.15:
        return rng.choice(PLACEHOLDER_TIMES)
    return rng.choice(BOUNDARY_TIMES) + rng.choice(TIME_OFFSETS)


def _random_activity(rng: random.Random, activity_id: int) -> dict:
    timestamp_columns = (
        "data_hora_lan",
        "ag_data_hora",
        "prazo_data_inicio",
        "cumprido_em",
    )
    row = {
        "id_tramitacao": activity_id,
        "id_processo": rng.choice([None, *CASE_IDS]),
        "id_workflow_instancia": rng.choice(WORKFLOW_IDS),
        "evento": rng.choice(EVENT_CODES),
        "id_tramitacao_situacao": rng.choice(LABEL_IDS),
        "id_tramitacao_motivo": rng.choice(LABEL_IDS),
        "texto": rng.choice(NOTES),
        **{name: rng.choice(PERSON_IDS) for name in rollup.PERSON_COLUMNS.values()},
        **{name: _random_time(rng) for name in timestamp_columns},
    }
    if rng.random() < 0.4:
        row |= {"id_processo": 1, "id_workflow_instancia": 1}
        if rng.random() < 0.5:
            row |= {"evento": "$CT", "id_pessoa_atribuida": None, "texto": None}
    return row


def _random_changes(rng: random.Random, activity_ids: list[int]) -> list[dict]:
    target_ids = [*rng.sample(activity_ids, 80), *range(700, 720), *[5] * 50]
    changes = []
    for change_id in [LOWEST_ID, *range(250), HIGHEST_ID]:
        target_id = rng.choice(target_ids)
        op = rng.choice(["I", "U", "U", "U", "D", "d", "D "])
        row = (
            {"id_tramitacao": target_id}
            if op == "D"
            else _random_activity(rng, target_id)
        )
        changed_at = rng.choice(BOUNDARY_TIMES) + rng.choice(TIME_OFFSETS)
        row |= {"change_id": change_id, "op": op, "changed_at": changed_at}
        changes += [row] * rng.choice([1, 1, 1, 2, 3])
    return rng.sample(changes, len(changes))


def _random_history_lines(
    rng: random.Random, activities: list, count: int, blanks: bool
) -> list[dict]:
    lines = []
    for line_no in rng.sample(range(count), count):
        if lines and rng.random() < 0.4:
            overrides = rng.choice(
                [{}, {}, {"situacao": ""}, {"situacao": None}, {"CumpridoPor": 8}]
            )
            lines.append({**rng.choice(lines), **overrides, "line_no": line_no})
            continue
        activity = rng.choice(activities)
        row = {column.name: _random_cell(rng, column.dataType) for column in HISTORY}
        row |= {name: activity[name] for name in HISTORY_KEY}
        row |= {
            "GrupoTrabalho": rng.choice(WORK_GROUPS),
            "QtdAgendas": rng.choice([None, 0, 1, 5]),
        }
        if rng.random() < 0.15:
            row["id_workflow_instancia"] = rng.choice(WORKFLOW_IDS)
        if not blanks:
            defaults = {
                "GrupoTrabalho": 10,
                "MenorLancamentoPrincipal": BOUNDARY_TIMES[0],
                "evento": "PRZ",
            }
            defaults |= {"ID": 1, "QtdAgendas": 0, "id_processo": 1}
            row |= {
                name: value for name, value in defaults.items() if row[name] is None
            }
        elif rng.random() < 0.1:
            row = rng.choice([{}, {**row, "id_tramitacao": None}])
        lines.append({**row, "line_no": line_no})
    return lines


def _random_cell(rng: random.Random, data_type: object) -> object:
    if data_type == TIMESTAMP_NTZ:
        return _random_time(rng)
    return rng.choice(NOTES[:-1] if data_type == TEXT else PERSON_IDS)


def _random_csv_file(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "\ufeff", "\n\r\n", "\r", "\ufeff\ufeff", '""', '"']
        )
    extra_columns = [
        "observacao",
        "Observacao",
        "id",
        "",
        "a.b`c",
        'x"y',
        "file_id",
        "texto",
        " texto",
    ]
    header = [
        *HISTORY_KEY,
        *rng.sample(HISTORY_COLUMNS, 4),
        *rng.choices(extra_columns, k=2),
    ]
    header = rng.sample(header, len(header) - (rng.random() < 0.2))
    numbers = ["", "1", "1.0", "2", "-0", "007", "3000000000"] * 6
    numbers += [".0", "1.0.0", "+1", " 1", "1\n", "NA", "\uff11"]
    numbers += [str(HIGHEST_ID), str(HIGHEST_ID + 1)]
    times = ["", "2025-03-09 02:30:00", "2024-02-29", "0001-01-01", "1582-10-10"] * 6
    times += [
        "2025-02-29",
        "0000-01-01",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-1-1",
    ]
    texts = [note for note in NOTES if note is not None] + [
        '\x00"',
        "\n",
        "#",
        "\ufeff",
    ]
    pools = {
        c.name: {TIMESTAMP_NTZ: times, TEXT: texts}.get(c.dataType, numbers)
        for c in HISTORY
    }
    records = [header]
    for _ in range(rng.randrange(6)):
        record = [rng.choice(pools.get(name, texts)) for name in header]
        records.append(
            rng.choice([record] * 25 + [record[:1], record[:4], [*record, ""], []])
        )

    def format_field(value: str) -> str:
        needs_quotes = (
            any(character in value for character in '",\r\n') or rng.random() < 0.2
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    text = "".join(
        ",".join(map(format_field, r)) + rng.choice(["\n", "\r\n"]) for r in records
    )
    if rng.random() < 0.15:
        offset = rng.randrange(len(text))
        text = text[:offset] + rng.choice('"\r') + text[offset:]
    return rng.choice(["", "", "\ufeff", "\n"]) + rng.choice(
        [text, text.rstrip("\r\n")]
    )


def _random_run(rng: random.Random, run_id: int) -> tuple:
    return (
        run_id,
        rng.choice(
            [date(2026, 1, 15), date(2025, 3, 31), date(2025, 10, 17), date(2025, 6, 1)]
        ),
        rng.choice(
            [None, None, date(2024, 12, 31), date(2025, 3, 1), date(2025, 10, 20)]
        ),
        rng.choice([None, 0, -5, 1, 30]),
        rng.choice(
            [None, [], [None], [10], [10, 10, None, 20], [10, 30, 70], [10, 40], [999]]
        ),
    )


def _random_attachment(rng: random.Random, attachment_id: int) -> tuple:
    received_at = _random_time(rng)
    document_time = _random_time(rng)
    return (
        attachment_id,
        1,
        rng.choice(NOTES),
        received_at and received_at.replace(tzinfo=timezone.utc),
        document_time and document_time.date(),
        rng.choice([None, Decimal("0.00"), Decimal("-9999999999.99")]),
        rng.choice([None, [], [None], rng.sample(NOTES, 3), ["\x1f\b\f/\u2028"]]),
        rng.choice([None, {}, {"channel": rng.choice(NOTES), "page_count": 0}]),
        rng.choice([None, b"", b"\x00\xab"]),
    )


def _random_holiday(rng: random.Random, holiday_id: int) -> tuple:
    base_time = _random_time(rng)
    holiday_date = base_time and base_time.date() + timedelta(days=rng.randrange(6))
    return holiday_id, rng.choice([None, None, 10, 10, 20, 999]), holiday_date, None
