"""Synthetic row builders for small test cases with hand-computed results."""

from datetime import date, datetime, time, timedelta

from tests.support import WEATHER_HEADER


def day_of_2024(day: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(day - 1)


def cases(
    municipality_code: str | None,
    day: date,
    count: int = 1,
    delay: int = 0,
    **overrides,
) -> list[dict]:
    row = {
        "notification_no": day.toordinal(),
        "dt_notific": f"{day:%Y%m%d}",
        "id_municip": municipality_code,
        "file_name": "a.csv",
        "received_at": datetime.combine(day + timedelta(delay), time(12)),
    }
    return [row | overrides] * count


def reading(municipality_code: str, day: int, **measures) -> dict:
    raw_values = {
        name: None if value is None else str(value) for name, value in measures.items()
    }
    return raw_values | {
        "file_name": f"{municipality_code}.csv",
        "line_no": day + 1,
        "data_medicao": str(day_of_2024(day)),
        "received_at": datetime(2024, 6, 1),
    }


def make_request(
    request_number: int, last_day: int = 10, days: int = 7, **overrides
) -> dict:
    lines = [
        f"{day_of_2024(day)};{day};20;50;2"
        for day in range(last_day - days + 1, last_day + 1)
    ]
    row = {
        "request_id": request_number,
        "submitted_at": datetime.combine(day_of_2024(last_day + 1), time()),
        "ibge_code": "1000011",
        "csv_name": "upload.csv",
        "csv_text": "\n".join([WEATHER_HEADER, *lines]),
    }
    return row | {f"cases_d{lag}": str(10 * lag) for lag in range(1, 8)} | overrides
