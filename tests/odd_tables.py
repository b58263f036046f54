"""Generate small input tables that consist mostly of edge cases.

All data, including the malformed feed lines, is synthetic. Values are sampled from short lists,
so ties, duplicate keys and gaps of exactly 30 minutes, one hour or 30 days are common.
"""

import json
from datetime import datetime
from random import Random

from tests.rows import fact, param
from tillbook.functions.days import DAY_MICROS, MINUTE_MICROS
from tillbook.sources.declarations import (
    ERASURE_REQUESTS,
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
    Source,
)

HISTORY_DAYS = [
    "20240229",
    "20240514",
    "20240515",
    "20240714",
    "20240715",
    "20240802",
    "20240930",
]
EVENT_DAYS = [
    "20240930",
    "20241031",
    "20241120",
    "20241126",
    "20241129",
    "20241206",
    "20250101",
]
ANCIENT_DAYS = ["15821010", "19700101"]
INVALID_DAYS = [
    "20240230",
    "2024-11-29",
    "2024112",
    "20241129\n",
    "２０２４１１２９",
    "00000101",
    "",
]
EDGE_CASE_SHARDS = ["20241125", "20241130", "20241130/b", "20241205", "intraday", ""]

MEDIUMS = (
    ["cpc"] * 4
    + ["organic"] * 3
    + [None, "", "(not set)", "(none)", "CPC", "cpc ", "null"]
)
MEDIUMS += [
    "(data deleted)",
    "x (data deleted)",
    "(Data Deleted)",
    'a,"b"\\\r\n',
    "～",
    "🔔",
]
USERS = ["kiosk"] * 20 + [None] * 3 + ["", "u1 ", "U1", "～", "🔔"]
USERS += [f"u{number}" for number in range(32)]
VALUES = [None, None, 0.0, -0.0, -7.5, 0.005, 1.005, 19.995, 10.0, 10.0, 2.5, 1234.56]
EVENT_NAMES = (
    ["purchase"] * 7
    + ["session_start"] * 5
    + ["view_item", "add_to_cart", "page_view"] * 2
)
EVENT_NAMES += ["begin_checkout"] * 2 + [
    "refund",
    "view_search_results",
    "Purchase",
    "purchase ",
    None,
]
ITEM_IDS = ["a", "b", "c", "d", "e"] * 3 + [
    None,
    "(not set)",
    "",
    "～",
    "🔔",
    *"fghijk",
]
ORDER_IDS = (
    [None, "", "(not set)"] * 8 + ["hot"] * 20 + [f"t{number}" for number in range(80)]
)

START_MICROS = 1_732_924_800_000_000
FEED_FIELDS = (
    "event_date",
    "event_timestamp",
    "event_name",
    "event_params",
    "event_value_in_usd",
    "user_pseudo_id",
    "traffic_source",
    "items",
)


def generate_edge_case_tables(seed: int) -> dict[Source, list]:
    """Generate rows for all five input tables, keyed by source."""
    rng = Random(seed)
    history = _with_duplicates(rng, [_random_fact(rng) for _ in range(300)])
    restatements = [
        _random_restatement(rng, history, version) for version in range(200)
    ]
    erasure_users = ["u1", "u1", "u2 ", "kiosk", "nobody", "", None]
    return {
        WEB_EVENTS: _with_duplicates(rng, [_random_event(rng) for _ in range(2000)]),
        PURCHASE_HISTORY: history,
        RESTATED_EVENTS: _with_duplicates(rng, restatements),
        FEED_LINES: [
            (n, rng.choice(["a", "b", ""]), _random_feed_line(rng)) for n in range(300)
        ],
        ERASURE_REQUESTS: [
            (n, user, datetime(2025, 1, 1)) for n, user in enumerate(erasure_users)
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.08 else value


def _random_timestamp(rng: Random) -> int:
    days = rng.choice([0, 0, 0, -30, -30, -31, 30])
    offset = rng.randint(-4, 4) * 30 * MINUTE_MICROS + rng.choice([0, 0, 0, 1, -1])
    return offset if rng.random() < 0.03 else START_MICROS + days * DAY_MICROS + offset


def _random_struct(rng: Random, **choices: list) -> dict | None:
    return _maybe_null(
        rng, {name: rng.choice(values) for name, values in choices.items()}
    )


def _random_params(rng: Random) -> list[dict] | None:
    choices = {
        "ga_session_id": [1, 1, 1, 1, 2, 2, -(2**63), "1", None],
        "medium": MEDIUMS,
        "page_location": ["/", "/?a#b", "/x#y?z\n", "/～", "/🔔", "", None, 3],
        "value": [3, 2.5, "3", None],
        "session_engaged": [1, 0, 2, "1", "0", "yes", None],
        "engagement_time_msec": [0, 1500, "9", None],
        "search_term": ["mug", "Mug", "", None],
        "checkout_variant": ["steps"] * 6 + ["one_page", None],
        None: [1],
    }
    entries = [
        param(key, rng.choice(values))
        for key, values in choices.items()
        for _ in range(rng.choice([1] * 10 + [0, 2]))
    ]
    rng.shuffle(entries)
    return rng.choice([entries] * 20 + [[], None])


def _random_items(rng: Random) -> list[dict] | None:
    items = [
        {
            "item_id": rng.choice(ITEM_IDS),
            "item_category": rng.choice(["mugs", None]),
            "price_in_usd": rng.choice([2.5, 10.0, 10.0, None]),
            "quantity": rng.choice([1, 1, 4, 0, -3, None, None]),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 8]))
    ]
    return _maybe_null(rng, items)


def _random_event(rng: Random) -> dict:
    day = rng.choice(EVENT_DAYS * 8 + ANCIENT_DAYS + INVALID_DAYS)
    is_on_time = day in EVENT_DAYS and rng.random() < 0.7
    return {
        "event_date": day,
        "event_timestamp": _random_timestamp(rng),
        "event_name": rng.choice(EVENT_NAMES),
        "event_params": _random_params(rng),
        "event_value_in_usd": rng.choice(VALUES),
        "user_pseudo_id": rng.choice(USERS),
        "traffic_source": _random_struct(
            rng, name=["sale", None], medium=MEDIUMS, source=["s", None]
        ),
        "user_id": rng.choice(USERS) if rng.random() < 0.02 else rng.choice([None, ""]),
        "user_first_touch_timestamp": _maybe_null(
            rng, _random_timestamp(rng) - 31 * DAY_MICROS
        ),
        "device": _random_struct(
            rng, category=["mobile", "(not set)", None], browser=["b", None]
        ),
        "geo": _random_struct(rng, country=["Peru", "", None]),
        "ecommerce": _random_struct(rng, transaction_id=ORDER_IDS),
        "items": _random_items(rng),
        "shard_suffix": (
            day if is_on_time else rng.choice(EVENT_DAYS + EDGE_CASE_SHARDS)
        ),
    }


def _random_fact(rng: Random) -> tuple:
    return fact(
        day=_maybe_null(rng, rng.choice(HISTORY_DAYS)),
        user=rng.choice(USERS),
        medium=rng.choice(MEDIUMS),
        value=rng.choice(VALUES),
        instant=_maybe_null(rng, rng.randint(1, 3)),
        session=_maybe_null(rng, rng.randint(1, 2)),
        items=rng.choice([None, -9, 0, 1, 3]),
    )


def _random_restatement(rng: Random, history: list[tuple], version: int) -> dict:
    row = _random_event(rng) | {
        "restatement_id": version,
        "restated_at": datetime(2025, 1, 1),
    }
    day, _, user, session, _, timestamp, _ = rng.choice(history)
    if day is None or timestamp is None or rng.random() < 0.2:
        return row
    return row | {
        "event_name": "purchase",
        "event_date": f"{day:%Y%m%d}",
        "user_pseudo_id": user,
        "event_timestamp": timestamp,
        "event_params": [param("ga_session_id", session)] * rng.choice([1] * 9 + [2]),
    }


def _random_feed_line(rng: Random) -> str | None:
    row = _random_event(rng)
    fields = {name: row[name] for name in FEED_FIELDS if rng.random() < 0.95}
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    type_mismatches = [
        {"event_timestamp": "12"},
        {"event_value_in_usd": "NaN"},
        {"event_value_in_usd": ""},
        {"items": [{"quantity": 1}, {"price_in_usd": "free"}]},
        {"event_params": [{"key": "value", "value": {"float_value": "1.5"}}]},
    ]
    malformed_lines = [
        None,
        "",
        "  ",
        "null",
        "12",
        '"text"',
        text[:-1],
        f"[{text}]",
        text + text,
    ]
    malformed_lines += [f"{text} x", f"{text},", f"{text}}}", text.replace('"', "'")]
    malformed_lines += [json.dumps(fields | override) for override in type_mismatches]
    valid_lines = [
        text,
        f" {text}\t",
        "{}",
        json.dumps({"unknown": [1, {"x": "y"}]} | fields),
    ]
    return rng.choice(malformed_lines if rng.random() < 0.3 else valid_lines)
