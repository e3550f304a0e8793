"""Edge-case input rows for tests. All data, including the corrupted text, is synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import cycle

NOON = datetime(2024, 5, 14, 12, tzinfo=UTC)

DATES = [
    "2008-02-29",
    "20080229",
    "2009-02-29",
    "2008-0229",
    "-2-0-0-8-1-2-3-1-",
    "2008-12-31",
    "20081231-",
    "2009-01-01",
    "2010-12-31",
    "20101231--",
    "2011-01-01",
    "2008-1-1",
    "2008-01-1 ",
    " 20080101",
    "20080101\n",
    "2008-01-01T00",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "２００８０１０１",
    "",
    None,
]

CODES = [
    "250",
    "\t 4280",
    "\x0b491",
    " 430",
    "209.9",
    "210",
    "14x",
    "25",
    "V580",
    "0580",
    "",
]

SCORE_LINES = [
    "1.2.3.4",
    "-0.1,-0.2,-0.7",
    "1e5e5 2",
    "7. 8. 9.",
    "0.4 0.4 0.2",
    "0.1,0.2",
    "٠.١ ٠.٢ ٠.٧",
    "error 500\nat line 3,\tcolumn 7",
    " \t",
    None,
]

_REQUEST_FIELDS = ",".join(["1"] * 75)
REQUESTS = [
    f"{_REQUEST_FIELDS},1",
    f"-1,{_REQUEST_FIELDS}",
    f" +.5e1 ,{_REQUEST_FIELDS}",
    f"0.5,{_REQUEST_FIELDS}",
    f"1e300,{_REQUEST_FIELDS}",
    f"NaN,{_REQUEST_FIELDS}",
    f"1,{_REQUEST_FIELDS},",
    "1f,0x10,inf,5.,1 2,,n/a",
    '{"vector": [null,' + _REQUEST_FIELDS + "]}",
    '{"vector": [3.0, 11.873421, 1234565, 1234575, 999999.5, 0.000012, 0.00009999996, -2.5]}',
    '{"vector": [1, "2", true, [3], {"a": 4}]}',
    '{"vector": []}',
    '{"vector": 3}',
    '{"other": [1]}',
    '{"vector": [1, 2',
    '{"vector": [1]} and more',
    " ",
    "",
    None,
]

RESPONSES = [
    "0.2,0.4,0.4\n",
    "row 7: [0.7, 0.2, 1E-1]",
    '{"predictions": [[0.1, 0.2, 0.7], [1, 0, 0]]}',
    '{"predictions": [{"classes": [0, 1, 2], "score": [0.6, 0.3, 0.1]}]}',
    '{"predictions": [{"z": [0.2, 0.7, 0.1], "a": [0, 1, 2]}]}',
    '{"predictions": [{"format": "v1", "p": [0.2, 0.7, 0.1]}]}',
    '{"predictions": [{"score": "[0.2, 0.7, 0.1]"}]}',
    '{"predictions": [[0.2, null, 0.1]]}',
    '{"predictions": [[0.2, "0.7", 0.1]]}',
    '{"predictions": [[0.1, 0.2, 0.3, 0.4]]}',
    '{"predictions": [0.1, 0.2, 0.7]}',
    '{"predictions": [{}]}',
    '{"predictions": []}',
    '{"predictions": [[0.1, 0.2, 0.7]]',
    "0.5,0.5",
    "",
    None,
]


def request(event_id: int, minutes: float = 0, **fields: object) -> dict:
    """Build a request captured ``minutes`` after noon, with a Low-tier response by default."""
    timestamp = NOON + timedelta(minutes=minutes)
    return {
        "event_id": event_id,
        "endpoint_name": "trial",
        "inference_time": timestamp,
        "logged_at": timestamp,
        "status_code": 200,
        "latency_ms": 100,
        "request_body": REQUESTS[0],
        "response_body": "0.8,0.1,0.1",
        **fields,
    }


def label(event_id: int, tier: str | None, minutes: float = 0) -> dict:
    """Build a ground-truth label reported ``minutes`` after noon."""
    return {
        "event_id": event_id,
        "ground_truth_data": {"data": tier},
        "labeled_at": NOON + timedelta(minutes=minutes),
    }


def job(
    job_id: int, start: float | None, end: float | None, status: str = "Completed"
) -> dict:
    """Build a batch scoring job, with ``start`` and ``end`` given in seconds after noon."""
    offsets = {
        "created_at": -9000,
        "started_at": start,
        "ended_at": end,
        "logged_at": 9000,
    }
    timestamps = {
        name: NOON + timedelta(seconds=offset)
        for name, offset in offsets.items()
        if offset is not None
    }
    return {"job_id": job_id, "model_name": "trial", "job_status": status, **timestamps}


def person(person_id: int, **fields: object) -> dict:
    """Build a person row for a member aged 70 by default."""
    return {
        "person_id": person_id,
        "year_of_birth": 1938,
        "race_source_value": 1,
        **fields,
    }


def period(
    person_id: int | None,
    start: str | None = "2008-01-01",
    end: str | None = "2010-12-31",
) -> dict:
    """Build an observation period that spans all three study years by default."""
    return {
        "person_id": person_id,
        "observation_period_start_date": start,
        "observation_period_end_date": end,
    }


def make_visit(person_id: int | None, start_date: str | None, **fields: object) -> dict:
    """Build a visit that starts on ``start_date``."""
    return {"person_id": person_id, "visit_start_date": start_date, **fields}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case rows for every input table, with IDs that the sample datasets don't use."""
    date_ranges = list(zip(cycle([-1, 0, 2, 3, None]), DATES, [*DATES[1:], DATES[0]]))
    payloads = enumerate(zip(REQUESTS * len(RESPONSES), cycle(RESPONSES)), start=-1000)
    captured_requests = [
        request(
            event_id,
            event_id % 7 * 5,
            request_body=request_body,
            response_body=response_body,
        )
        for event_id, (request_body, response_body) in payloads
    ]
    score_outputs = zip(cycle([-1, 0, 2, 3, 5, 6, None]), SCORE_LINES)
    tiers = cycle(["Low", "High", "Medium", "high", None, "Low ", "High"])
    return {
        "person": [
            person(-1, location_id=-1, year_of_birth=2009, race_source_value=None),
            person(0, location_id=-2, year_of_birth=1850, race_source_value=0),
            person(2, location_id=-3),
        ],
        "member_location": [
            {"location_id": -1, "state": ""},
            {"location_id": -2, "state": ' O\'Neil, "N\\W"\n'},
            {"location_id": -3, "state": "𝒜"},
        ],
        "observation_period": [
            *map(period, [-1, 0, 2, 2, 3]),
            *(period(*row) for row in date_ranges),
        ],
        "visit_occurrence": [
            make_visit(
                person_id,
                start,
                visit_end_date=end,
                visit_concept_id=9201,
                care_site_id=-5,
            )
            for person_id, start, end in date_ranges
        ],
        "condition_occurrence": [
            {
                "person_id": person_id,
                "condition_start_date": date,
                "condition_source_value": code,
            }
            for (person_id, date, _), code in zip(date_ranges * 3, cycle(CODES))
        ],
        "drug_exposure": [
            {"person_id": person_id, "drug_exposure_start_date": date}
            for person_id, date, _ in date_ranges
        ],
        "drug_era": [
            {"person_id": person_id, "drug_era_start_date": date}
            for person_id, date, _ in date_ranges
        ],
        "procedure_occurrence": [
            {
                "person_id": person_id,
                "procedure_date": date,
                "procedure_source_value": code,
            }
            for (person_id, date, _), code in zip(date_ranges, cycle(CODES))
        ],
        "death": [
            {"person_id": 2, "death_date": date} for date in ("2011-01-01", None, None)
        ],
        "score_output": [
            {
                "line_id": -line_number,
                "run_name": "odd, é",
                "person_id": person_id,
                "output_line": line,
            }
            for line_number, (person_id, line) in enumerate(score_outputs, start=1)
        ],
        "endpoint_capture": [
            *captured_requests,
            *captured_requests[:5],
            request(-1, status_code=None, latency_ms=None, endpoint_name="idle"),
        ],
        "scoring_job": [job(-1, 0, 0), job(-1, 0, 0), job(-2, 1, 0), job(-3, None, 5)],
        "ground_truth": [
            *(label(row["event_id"], next(tiers)) for row in captured_requests * 2),
            {**label(-1, None), "ground_truth_data": None},
        ],
    }
