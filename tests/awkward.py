"""Generate small random tables full of ties, nulls and invalid values. All data, even malformed JSON, is synthetic.

Columns have low cardinality, so rows tie on many leading columns and every tie-breaker is exercised.
"""

import hashlib
import json
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

from tests.building import at

REPO_IDS = (7, 7, 7, 7, 8, 9, 10, -3, 5_000_000_000, None)
# The last two sort in opposite orders by UTF-16 code unit and by code point.
LANGUAGES = (
    "Ambrix",
    "ambrix",
    "Ambrix ",
    "Unknown",
    "NQ/Tab:*",
    "Gault'n",
    "Ｗ",
    "🚀",
)
TOPICS = (
    [],
    ["a"],
    ["a", "b"],
    ["a b"],
    ["a,b"],
    ["A", "A"],
    ["", "b"],
    [None],
    ["a", None],
    None,
)
# Around a daylight-saving gap, a month boundary, the retention cutoffs and the default "now".
BASE_TIMES = (
    "02-28 23:59:50",
    "03-08 02:30",
    "03-31 12:00",
    "05-30 12:00",
    "06-22 12:00",
    "06-28 12:00",
    "06-29 12:00",
)
TIME_OFFSETS_S = (
    0,
    0,
    0,
    -0.001,
    0.000001,
    10,
    30,
    -30.001,
    300,
    -300.5,
    600,
    3600,
    -86_400,
    40 * 86_400,
)
SENTINEL_TIMESTAMPS = (
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 55),
    datetime(1900, 1, 1),
)
BAD_TIMES = (
    None,
    "",
    "unknown",
    "2026-02-30T10:00:00+00:00",
    "2026-6-1 10:00:00",
    "2026-06-22",
    "2026-06-22T10:00:00",
)
BATCHES = (
    "20260601000000_1780000000000",
    "20260601000000_1780000300000",
    "20260601000000_1780099300007",
    "20260602000000_1780000000000",
    "20260602000000_1780000000000\n",
    "2026_17",
    None,
)
INVALID_JSON_OBJECTS = (
    None,
    "",
    " \t\n",
    "null",
    "42",
    "[]",
    '[{"repo_id": 7}]',
    '"text"',
    "{'repo_id': 7}",
    "{} {}",
    "{},{}",
)
INVALID_NUMBERS = ("7", "n/a", 1.5, True, [1], {"repo_id": 8, "stars": 1}, 2**63)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    random = Random(seed)
    return {
        "repo_observations": _generate_with_duplicates(random, _observation, 260),
        "repo_details": [
            row | {"payload": _json(random, row["payload"])}
            for row in _generate_with_duplicates(random, _detail, 80)
        ],
        "repo_messages": _messages(
            random, _generate_with_duplicates(random, _observation, 160)
        ),
        "detail_messages": _messages(
            random, _generate_with_duplicates(random, _detail, 80)
        ),
        "search_responses": [
            _response(random, response_id)
            for response_id in random.sample(range(1000), 60)
        ],
        "language_categories": [
            {"language_name": name, "category": category}
            for name, category in (
                ("Ambrix", "Systems"),
                ("ambrix", None),
                ("🚀", "Web"),
                ("Unused", "Web"),
            )
        ],
        "lineage_log": [
            _lineage_entry(random, entry_id)
            for entry_id in random.sample(range(1000), 90)
        ],
        "quality_check_log": [
            _check_result(random, result_id)
            for result_id in random.sample(range(1000), 90)
        ],
    }


def _time(random: Random) -> datetime | None:
    timestamp = at(random.choice(BASE_TIMES)) + timedelta(
        seconds=random.choice(TIME_OFFSETS_S)
    )
    return (
        random.choice((None, None, None, *SENTINEL_TIMESTAMPS))
        if random.random() < 0.12
        else timestamp
    )


def _common_fields(random: Random) -> dict:
    repo_id = random.choice(REPO_IDS)
    insert_time = _time(random)
    poll_time = (insert_time or at(BASE_TIMES[0])) - timedelta(
        seconds=random.choice(TIME_OFFSETS_S)
    )
    event_time = poll_time.isoformat() + random.choice(
        ("+00:00", "+00:00", "+00:00", "Z", "-02:30")
    )
    event_time = random.choice(BAD_TIMES) if random.random() < 0.15 else event_time
    digest = hashlib.md5(f"{repo_id}:{event_time}".encode()).hexdigest()
    return {
        "record_id": random.choice((digest, digest, digest, digest.upper(), "", None)),
        "repo_id": repo_id,
        "crawl_batch": random.choice(BATCHES),
        "event_time": event_time,
        "_insert_time": insert_time,
    }


def _observation(random: Random) -> dict:
    counters = ("stars", "forks", "daily_stars", "stars_1d", "stars_7d", "open_issues")
    return _common_fields(random) | {
        **{name: random.choice((-1, 0, 0, 5, 9, 2**40, None)) for name in counters},
        "repo_name": random.choice(("ann/kit", "Ann/kit", "kit", "", " é'\"\n", None)),
        "description": random.choice(("", "words", "🚀" * 2000, None)),
        "url": random.choice(
            ("https://code.example/a", "https://code.example/b", None)
        ),
        "language": random.choice(LANGUAGES),
        "topics": random.choice(TOPICS),
        "owner": random.choice(("ann", "Ann", "", None)),
        "license": random.choice(("", "FreeUse-1.0")),
        "is_fork": random.choice((True, False, None)),
        "created_at": random.choice(
            (
                "2026-01-01T23:59:59Z",
                "2026-01-02T00:00:00Z",
                "2026-03-04",
                "2026-13-01",
                None,
            )
        ),
    }


def _detail(random: Random) -> dict:
    timestamps = (
        "2026-03-08T02:30:00Z",
        "2026-03-09T00:00:01Z",
        "2026-02-30T00:00:00Z",
        "2026-03-09T00:00:00",
        None,
    )

    def make_entry() -> object:
        fields = {
            "id": random.choice((1, 2, 3, 3, "4", 1.5, None)),
            "number": random.choice((1, 2, None)),
            "title": random.choice(("a", "B", None)),
            "state": random.choice(("open", "closed", "closed", "Closed", None)),
            "user": random.choice(
                ({"login": "ann"}, {"login": "Ann"}, {"login": None}, {}, "ann", None)
            ),
            **{
                name: random.choice(timestamps)
                for name in ("created_at", "updated_at", "closed_at")
            },
        }
        return (
            random.choice((5, None, '{"id": 9}', [{"id": 9}]))
            if random.random() < 0.1
            else _drop_random_fields(random, fields)
        )

    entries = [make_entry() for _ in range(random.randrange(6))]
    payload = (
        random.choice(({"id": 1, "message": "switched off"}, None, 3))
        if random.random() < 0.1
        else entries
    )
    return _common_fields(random) | {
        "data_type": random.choice(("issues", "issues", "pulls", "Issues", None)),
        "payload": payload,
    }


def _generate_with_duplicates(
    random: Random, make_row: Callable[[Random], dict], count: int
) -> list[dict]:
    """Generate random rows, exact duplicates, and near-duplicates that differ in a few columns."""
    rows = [make_row(random) for _ in range(count)]
    for _ in range(count):
        new_row, base_row = make_row(random), random.choice(rows)
        rows.append(
            base_row
            | {
                name: new_row[name]
                for name in random.sample(list(new_row), random.randrange(5))
            }
        )
    random.shuffle(rows)
    return rows


def _drop_random_fields(random: Random, fields: dict) -> dict:
    return {name: value for name, value in fields.items() if random.random() > 0.04}


def _json(random: Random, value: object) -> str | None:
    """Serialize to JSON, occasionally truncating it, adding trailing garbage or substituting an invalid payload."""
    text = json.dumps(
        value,
        default=str,
        ensure_ascii=random.random() < 0.5,
        indent=random.choice((None, None, 1)),
    )
    truncated = text[: random.randrange(len(text))]
    with_garbage = text + random.choice((" x", "]", "}", ",1"))
    malformed = (truncated, with_garbage, random.choice(INVALID_JSON_OBJECTS))
    return (
        random.choice(malformed)
        if random.random() < 0.12
        else random.choice(("", "\n ")) + text
    )


def _messages(random: Random, rows: list[dict]) -> list[dict]:
    # Offset gaps vary widely, so that messages fall into both nearby and distant offset blocks.
    offsets = accumulate(
        (random.choice((1, 1, 100, 2**16, 2**39)) for _ in rows), initial=-(2**17)
    )
    messages = []
    for offset, row in zip(offsets, rows, strict=False):
        fields = _drop_random_fields(random, row) | {
            "collector": {"stars": -7},
            "Stars": 1,
        }
        if random.random() < 0.15:
            fields[random.choice(("repo_id", "stars", "forks", "open_issues"))] = (
                random.choice(INVALID_NUMBERS)
            )
        if random.random() < 0.1:
            fields |= random.choice(
                (
                    {"language": None},
                    {"repo_name": 12},
                    {"topics": "none"},
                    {"is_fork": "true"},
                )
            )
        messages.append(
            {
                "msg_offset": offset,
                "msg_value": _json(random, fields),
                "msg_time": row["_insert_time"],
            }
        )
    return messages


def _response(random: Random, response_id: int) -> dict:
    def make_item() -> object:
        fields = {
            "id": random.choice(REPO_IDS),
            "full_name": "ann/kit",
            "html_url": "https://code.example/a",
            "description": random.choice((" words ", None)),
            "language": random.choice((*LANGUAGES, None)),
            **dict.fromkeys(
                ("stargazers_count", "forks_count", "open_issues_count"),
                random.randrange(9),
            ),
            "topics": random.choice((*TOPICS, ["a", None, 3])),
            "owner": random.choice(
                ({"login": "ann"}, {"login": None}, {"login": 4}, {}, None)
            ),
            "license": random.choice(({"spdx_id": "FreeUse-1.0"}, {}, None)),
            "fork": random.choice((True, False, None)),
            "created_at": random.choice(("2026-01-02T00:00:00Z", None)),
        }
        if random.random() < 0.3:
            fields[random.choice(list(fields))] = random.choice(INVALID_NUMBERS)
        return (
            random.choice((5, None, "x", []))
            if random.random() < 0.05
            else _drop_random_fields(random, fields)
        )

    page = {"items": [make_item() for _ in range(random.randrange(14))]}
    page = (
        random.choice(({}, {"items": None}, {"items": {"id": 1}}))
        if random.random() < 0.1
        else page
    )
    return {
        "response_id": response_id,
        "crawl_batch": random.choice(BATCHES[:4]),
        "event_time": random.choice(("2026-06-22T10:00:00+00:00", "unknown")),
        "page_no": random.randint(1, 3),
        "http_status": random.choice((200, 200, 200, 200, 200, 403, 502)),
        "body": _json(random, page),
    }


def _lineage_entry(random: Random, entry_id: int) -> dict:
    source = random.randrange(30)
    target = source + random.choice((1, 1, 1, 2, 5, 0, -1 if source > 20 else 1))
    return {
        "id": entry_id,
        "source_table": f"{random.choice('wwwwwwwW')}.t{source}",
        "target_table": f"w.t{target}",
        "relation": random.choice(("ETL", "ETL", "VIEW", "FK", "fk")),
        "batch_id": random.choice(("a", "b", None)),
        "etl_time": random.choice((at("03-08 02:30"), at("06-01 00:00"), None)),
    }


def _check_result(random: Random, result_id: int) -> dict:
    return {
        "id": result_id,
        "check_name": random.choice(
            ("t:often", "t:often", "T:often", f"t:rare{random.randrange(12)}")
        ),
        "status": random.choice(("PASS", "WARN", "FAIL", "FAIL", "pass")),
        "detail": _json(
            random,
            {"failed_rows": random.choice((0, 3, 3, -1, None, *INVALID_NUMBERS))},
        ),
        "checked_at": random.choice((at("03-08 02:30"), at("06-01 00:00"), None)),
    }
