"""Small input tables covering edge cases. All values, including the malformed ones, are synthetic."""

import math
from datetime import date, datetime, timedelta
from random import Random

from casetide.columns import MEASURES
from tests.support import BOM, WEATHER_HEADER, make_delivered_file

FIRST_DAY = date(2023, 12, 1)
ARCHIVE_END = datetime(2024, 3, 12, 8, 30)

# Series length by station code. The last two codes sort differently by code point than
# by UTF-16 code unit.
STATIONS = {
    "100001": 90,
    "100002": 70,
    "100003": 9,
    "100004": 8,
    "100005": 7,
    "100006": 2,
    "100007": 1,
    "100001_old": 12,
    "": 11,
    ' a;"b"\r\nc\\ ': 12,
    "\N{FULLWIDTH DIGIT ONE}": 12,
    "\N{MOSQUITO}": 12,
}

EDGE_CASE_CODES = [
    None,
    "",
    " ",
    ".0",
    "0",
    "100001.0",
    " 100002.0 ",
    "100001.0.0",
    "1 .0",
    "1000011",
]
EDGE_CASE_CODES += [
    "\t100001",
    "100001\n",
    "null",
    'a;"b",\r\nc',
    "não sabe",
    "999999",
    "\N{MOSQUITO}",
]
EDGE_CASE_COMPACT_DATES = [
    None,
    "",
    "20230230",
    "2024-01-05",
    "202401051",
    " 20240105 ",
    "20240105\n",
]
EDGE_CASE_COMPACT_DATES += [
    "00000101",
    "00010101",
    "15821010",
    "20420105",
    "+0240105",
    "２０２４０１０５",
]
EDGE_CASE_COMPACT_DATES += ["20230903"]
EDGE_CASE_ISO_DATES = [
    None,
    "",
    "2024-02-30",
    "05/01/2024",
    "2024-1-5",
    "2024-01-05 00:00",
    "0000-01-01",
]
MISSING_VALUES = ["", " ", "null", "NULL", "NA", "n/a", "NaN", "inf", " -Inf "]
INVALID_NUMBERS = [
    "---",
    "1.234,56",
    "12,3 mm",
    "1e999",
    "+inf",
    "Infinity",
    "0x10",
    "1d",
    ",",
    "1 2",
    "\t1",
]
NUMBER_VARIANTS = [",5", "12,", "+3", "-0", " 7,25 ", "1e2", "-1,5E-1", "007"]


def tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "notifications": notifications(rng),
        "notification_files": notification_files(),
        "weather_readings": weather_readings(rng),
        "weather_files": weather_files(rng),
        "municipal_indicators": municipal_indicators(),
        "forecast_requests": forecast_requests(rng),
        "notification_history": notification_history(rng),
        "weather_history": weather_history(rng),
    }


def notification_history(rng: Random) -> list[dict]:
    days = (
        date(rng.randint(2017, 2022), 12, 1) + timedelta(n % 70) for n in range(600)
    )
    return [
        {
            "notification_no": notification_no,
            "dt_notific": _maybe_edge_case(
                rng, 0.1, EDGE_CASE_COMPACT_DATES, f"{day:%Y%m%d}"
            ),
            "id_municip": _maybe_edge_case(
                rng, 0.3, [*EDGE_CASE_CODES, *STATIONS], "100001"
            ),
            "file_name": "past.csv",
        }
        for notification_no, day in enumerate(days)
    ]


def weather_history(rng: Random) -> list[dict]:
    """Generate mostly constant (stuck-sensor) series that overlap the archive's first days."""
    edge_cases = [*MISSING_VALUES, *NUMBER_VARIANTS, "---", "0", "-9999", "500", "60,5"]
    return [
        {
            "file_name": f"{code}-2023.csv",
            "line_no": line_no,
            "data_medicao": str(FIRST_DAY + timedelta(rng.randint(-60, 9))),
            "received_at": ARCHIVE_END,
        }
        | {
            measure: _maybe_edge_case(rng, 0.2, edge_cases, "0,0")
            for measure in MEASURES
        }
        for code in ("100001", "100006", "100099")
        for line_no in range(2, 100)
    ]


def notifications(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        day = FIRST_DAY + timedelta(
            rng.choice([rng.randrange(100), rng.randint(58, 62)])
        )
        code = rng.choice(["100001", "100001", "100002", rng.choice(list(STATIONS))])
        delay = timedelta(days=rng.choice([-1, 0, 0, 1, 2, 4, 7, 8, 28, 29]))
        sent_at = datetime(day.year, day.month, day.day, rng.choice([0, 12]))
        rows.append(
            {
                "notification_no": rng.randrange(1500),
                "dt_notific": _maybe_edge_case(
                    rng, 0.1, EDGE_CASE_COMPACT_DATES, f"{day:%Y%m%d}"
                ),
                "id_municip": _maybe_edge_case(rng, 0.2, EDGE_CASE_CODES, code),
                "unit_id": rng.choice([None, 1, 2, 3]),
                "classification": rng.choice([None, "confirmed", " Severe"]),
                "file_name": rng.choice(["a.csv", "A.csv", "b [1].csv"]),
                "received_at": min(sent_at + delay, ARCHIVE_END),
            }
        )
    return (
        rows
        + rows[:100]
        + [rows[0] | {"id_municip": None}, rows[1] | {"classification": "z"}]
    )


def notification_files() -> list[dict]:
    contents = {
        "plain.csv": "DT_NOTIFIC,ID_MUNICIP\n20240105,100001\n20240105,100001\n20240230,100001\n",
        "swapped [2].csv": f"{BOM}\r\n\r\nID_MUNICIP,DT_NOTIFIC\r\n100002.0, 20240320\r\n,20240105",
        "quoted+1.csv": (
            '"REMARKS","DT_NOTIFIC","ID_MUNICIP"\n"a, ""b""\n\n20240101,1\n","20240106","100001"\n'
            '"",20240107,"x,""y"""\n""\n'
        ),
        "ragged 50%.csv": "DT_NOTIFIC,X,ID_MUNICIP\n20240108\n20240108,1,100001,2,3\n \n,\n202401",
        "twice.csv": "ID_MUNICIP,DT_NOTIFIC,ID_MUNICIP,DT_NOTIFIC\n200001,20250103,9,20250109\n",
        "header only.csv": "DT_NOTIFIC,ID_MUNICIP\n\n",
        "empty.csv": "",
        "blank.csv": f"{BOM}\n\r\n",
        "no code.csv": "DT_NOTIFIC\n20240105\n",
        "lower case.csv": "dt_notific,id_municip\n20240105,100001\n",
        "semicolons.csv": "DT_NOTIFIC;ID_MUNICIP\n20240105;100001\n",
    }
    return [make_delivered_file(name, content) for name, content in contents.items()]


def weather_readings(rng: Random) -> list[dict]:
    rows = []

    def add_reading(
        file_name: str, day: object, cells: list, received_day: int = 1
    ) -> None:
        line = {
            "file_name": file_name,
            "line_no": len(rows) + 2,
            "data_medicao": day and str(day),
        }
        rows.append(
            line
            | dict(zip(MEASURES, cells), received_at=datetime(2024, 12, received_day))
        )

    for code, length in STATIONS.items():
        for index, offset in enumerate(sorted(rng.sample(range(length + 10), length))):
            day, cells = FIRST_DAY + timedelta(offset), _random_cells(rng, 4)
            if code == "100002":
                cells[3] = None
            if code == "100001" and (index < 12 or 30 < index < 45 or index > 75):
                cells[1] = "NA"
            add_reading(f"{code}.csv", day, cells)
            if rng.random() < 0.3:
                other_file = code + rng.choice([".csv", "-b.csv", ".new.csv", "-é.csv"])
                add_reading(
                    other_file,
                    day,
                    [rng.choice([cells[0], "9"]), *cells[1:]],
                    1 + index % 2,
                )
    for invalid_number in INVALID_NUMBERS:
        add_reading(
            "100001-late.csv",
            FIRST_DAY,
            rng.sample([invalid_number, "1", "x", None], 4),
            received_day=9,
        )
    for day in EDGE_CASE_ISO_DATES:
        add_reading("100008.csv", day, ["1", "junk", "3", "4"])
    rng.shuffle(rows)
    return rows


def weather_files(rng: Random) -> list[dict]:
    def make_lines(start_date: date, num_days: int, num_measures: int) -> str:
        return "\n".join(
            ";".join(
                [str(start_date + timedelta(offset)), *_random_cells(rng, num_measures)]
            )
            for offset in range(num_days)
        )

    new_year = date(2025, 1, 1)
    bad_lines = [
        "2025-01-20;1",
        "2025-01-21;1;2;3;4;5",
        " ",
        ";;;;",
        "2025-01-22;1;x;3;4",
    ]
    whitespace_header = "\tData \N{NO-BREAK SPACE}Medicao ;Nuvens (%);m² ½"
    return [
        make_delivered_file(
            "100001-fix.csv",
            f"{WEATHER_HEADER}\n{make_lines(date(2024, 2, 25), 30, 4)}\n",
        ),
        make_delivered_file(
            "100001-old.csv",
            f"{WEATHER_HEADER}\n{make_lines(date(2023, 11, 28), 5, 4)}",
        ),
        make_delivered_file(
            "100003.csv",
            "TEMP. (°C);DATA MEDICAO\r\n\r\n5;2023-12-05\r\n6;2023-12-05\r\n",
        ),
        make_delivered_file(
            "200001-a.csv",
            f"{BOM}\n{WEATHER_HEADER};Sun (h)\n{make_lines(new_year, 14, 5)}",
            2,
        ),
        make_delivered_file(
            "200001-b.csv", f"Data Medicao;Rain (mm)\n{make_lines(new_year, 3, 1)}", 2
        ),
        make_delivered_file(
            "200001-c.csv", f"Data Medicao;Loser\n{make_lines(new_year, 2, 1)}"
        ),
        make_delivered_file(
            "200002.csv",
            f"Data Medicao;Day;Cases;Fault;Values\n{make_lines(new_year, 3, 4)}",
        ),
        make_delivered_file(
            "200003 [x].csv", f"{whitespace_header}\n{make_lines(new_year, 3, 2)}"
        ),
        make_delivered_file(
            "200004.csv", "\n".join([WEATHER_HEADER, *bad_lines, " 2025-01-23 ;;;;"])
        ),
        make_delivered_file(
            "200001-dates only.csv", "Data Medicao\n2025-01-05\n2025-01-20\n", 3
        ),
        make_delivered_file("200005.csv", WEATHER_HEADER),
        make_delivered_file("200006.csv", ""),
        make_delivered_file("200007.csv", f"{BOM}\r\n"),
        make_delivered_file("200008.csv", "Data Medicao,Rain\n2025-01-01,1\n"),
        make_delivered_file("200009.csv", "Data Medicao;(%)\n2025-01-01;1\n"),
        make_delivered_file("200010.csv", "Data Medicao;a.b;AB;\n2025-01-01;1;2;3\n"),
        make_delivered_file(
            "200011.csv", f"Station: X\n{WEATHER_HEADER}\n{make_lines(new_year, 2, 4)}"
        ),
    ]


def municipal_indicators() -> list[dict]:
    columns = "codigo_ibge town_name uf population area_km2 progress_index income sanitation".split()
    rows = [
        (1000011, "Loser 1", "AA", 5, 1.0, 1.0, "1", "1"),
        (
            1000017,
            'Alfa, "26" de Maio',
            "BB",
            30_000,
            12.5,
            math.nan,
            "$ 1.234,56",
            "2019: 65,5 %",
        ),
        (1000020, "Beta", None, 15_000, None, math.inf, "1.2e+03", " -,5 "),
        (1000030, None, "unknown", 0, -math.inf, 55.5, "n/d", "  "),
        (1000040, "1-2", "BB", None, 3.0, None, "12.", "-"),
        (1000050, "", "", -3, 3.0, 1.0, "+7", "65,5\t"),
        (2000010, "Gama", "CC", 900, 3.0, 1.0, None, ""),
        (-15, "Negative", "CC", 10, 3.0, 1.0, "1", "1"),
        (5, "Zero", "CC", 15_000, 3.0, 1.0, "1", "1"),
    ]
    return [dict(zip(columns, row)) for row in rows]


def forecast_requests(rng: Random) -> list[dict]:
    def make_upload() -> str | None:
        offsets = rng.sample(range(50, 75), rng.choice([0, 6, 7, 7, 7, 10, 15]))
        lines = [
            ";".join([str(FIRST_DAY + timedelta(o)), *_random_cells(rng, 4)])
            for o in offsets
        ]
        valid_csv = "\n".join([WEATHER_HEADER, *lines])
        edge_cases = [
            None,
            "",
            f"{BOM}\n",
            valid_csv + "\n2024-02-30;1;2;3;4",
            valid_csv + "\n2024-03-01;1",
        ]
        edge_cases += [
            valid_csv.replace("Wind", "Gust"),
            valid_csv.replace("Rain (mm)", "temp c"),
        ]
        edge_cases += [
            "\n".join([valid_csv, *lines[:1]]),
            BOM + valid_csv.replace("\n", "\r\n\r\n"),
        ]
        return _maybe_edge_case(rng, 0.3, edge_cases, valid_csv)

    edge_case_codes = [
        None,
        "",
        " ",
        "abc",
        "1000017.0",
        "-15",
        "+1000020",
        " 7 ",
        "9" * 18,
        "1" * 19,
    ]
    edge_case_counts = [None, "", " ", "-1", "-0", "2.5", " +4 ", "many", "9" * 18]
    rows = [
        {
            "request_id": request_id,
            "submitted_at": datetime(2024, 1, 25)
            + timedelta(hours=12 * rng.randrange(40)),
            "ibge_code": _maybe_edge_case(rng, 0.3, edge_case_codes, "1000011"),
            "csv_name": _maybe_edge_case(rng, 0.1, [None, "", " "], "upload.csv"),
            "csv_text": make_upload(),
        }
        | {
            f"cases_d{n}": _maybe_edge_case(
                rng, 0.05, edge_case_counts, str(n * request_id)
            )
            for n in range(1, 8)
        }
        for request_id in range(300)
    ]
    return rows + rows[:30]


def _maybe_edge_case(
    rng: Random, probability: float, edge_cases: list, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_cells(rng: Random, count: int) -> list[str]:
    valid_cells = (f"{rng.uniform(0, 40):.1f}".replace(".", ",") for _ in range(count))
    return [
        _maybe_edge_case(rng, 0.2, MISSING_VALUES + NUMBER_VARIANTS, cell)
        for cell in valid_cells
    ]
