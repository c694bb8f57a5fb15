"""Random test tables sampled from small sets of edge-case values to cover ties, nulls and boundaries.

All IDs, names and malformed payloads are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from shoptrail.operators.rules import STANDARD_PAYLOAD_KEYS
from shoptrail.schemas import (
    COMMON_CATEGORY_PATH,
    PAYLOAD_KEY_SCHEMA,
    SHOP_CATEGORY_PATH,
)

Record = dict[str, Any]

# 02:30 does not exist in New York on this date because of the daylight saving time transition.
START = datetime(2019, 3, 10, 2, 30)
SECOND_OFFSETS = [0, 0, 1, 59, 60, 600, 1799, 1800, 1801, 3600, 3601, 77_399, 77_400]
DAY_OFFSETS = [0, 0, 0, 1, 1, 2, 6, 7, 8, 14, 27, 28, 30, 45]

SHOPS = ["1", "1", "1", "2", "-3", "4000000000", " 1 "]
SITES = [*SHOPS, "01", "+2", "5", "6", "7", "8", "1.0", "", "undefined", "9" * 20, None]
USERS = [
    "ann",
    "ann",
    "ann",
    "Ann",
    "bo",
    "bo ",
    "",
    None,
    "🎁" * 100,
    "🎁" * 101,
    "🎁" * 100 + "x",
    "가",
]
DEVICES = ["d1", "d1", "d2", "D2", "", None, "x" * 101, "x" * 102]
CODES = ["a", "a", "b", "c", "d", "B", "", " a", "7", "～", "🎁", None]
CATEGORY_NAMES = ["Home", "Home", "Pets", "pets", "Food, Drink", "", " ", None]
WORDS = [
    "red",
    "RED",
    "mug",
    "cup",
    "500ml",
    "É",
    "é",
    "가방",
    "1,000",
    '24"',
    "a\\b",
    "[new]",
    "x\ty",
    "🎁",
]
LOG_TYPES = [
    "view",
    "view",
    "view",
    "cart",
    "cart",
    "purchase",
    "purchase",
    "login",
    "search",
    "VIEW",
]

BAD_TIMESTAMPS = [
    None,
    "",
    "2019-02-30T00:00:00Z",
    "2019-03-10T24:00:00Z",
    "2019-03-10T02:30:60Z",
    "2019-03-10T02:30:00+09:00",
    "2019-03-10 02:30:00",
    "2019-3-10T02:30:00Z",
    "2019-03-10T02:30:00.5Z",
    "2019-03-10T02:30:00Z\n",
    "1552185000000",
]
BAD_DATES = [
    None,
    "",
    "2019-02-30",
    "2019-3-10",
    " 2019-03-10",
    "2019-03-10T00",
    "2020",
]
BAD_TIMES = [None, "", "24:00:00", "2:30:00", "02:30", "02:30:00.0", "10:00:00.123"]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for all six tables, keyed by table name."""
    rng = Random(seed)
    logs = (
        [_random_log(rng) for _ in range(1200)]
        + _generate_bot_logs(rng)
        + _generate_linked_logs(rng)
    )
    history = [_random_activity_row(rng) for _ in range(2000)] + [
        row for _ in range(60) for row in _random_basket(rng)
    ]
    return {
        "shop_logs": logs
        + [
            {**row, "yyyymm": rng.choice([201903, 201904])}
            for row in rng.sample(logs, 150)
        ],
        "item_categories": _with_duplicates(
            rng,
            [_random_category_row(rng) for _ in range(60)]
            + _generate_similar_items(rng),
        ),
        "category_updates": [
            _random_category_update(rng, update_id) for update_id in range(40)
        ],
        "activity_history": _with_duplicates(rng, history),
        "site_formats": [
            {"log_format": "default", "site_ids": [1, 2, 2, None]},
            {"log_format": "type1", "site_ids": [-3]},
            {"log_format": "type2", "site_ids": [4000000000, 1]},
            {"log_format": "type3", "site_ids": []},
            {"log_format": "without rules", "site_ids": [5]},
        ],
        "payload_keys": [
            dict(zip(PAYLOAD_KEY_SCHEMA.names, rule, strict=True))
            for rule in STANDARD_PAYLOAD_KEYS
        ],
    }


def _random_datetime(rng: Random) -> datetime:
    return START + timedelta(
        days=rng.choice(DAY_OFFSETS), seconds=rng.choice(SECOND_OFFSETS)
    )


def _random_timestamp(rng: Random, event_time: datetime) -> str:
    offset_hours, suffix = rng.choice(
        [(0, "Z"), (0, ".999Z"), (9, ".000+09:00"), (-7.5, ".250-07:30")]
    )
    return (event_time + timedelta(hours=offset_hours - 9)).isoformat() + suffix


def _random_name(rng: Random) -> str | None:
    return rng.choice(
        [None, "", "ends]\n", *[" ".join(rng.sample(WORDS, rng.randint(1, 4)))] * 6]
    )


def _random_payload(rng: Random) -> str | None:
    def random_code_value() -> Any:
        return rng.choice(
            [rng.choice(CODES), rng.sample(CODES, rng.randint(0, 3)), 7, [7, 8], "a,b"]
        )

    def random_name_value() -> Any:
        name_list = [_random_name(rng) for _ in range(rng.randint(0, 3))]
        return rng.choice(
            [
                _random_name(rng),
                _random_name(rng),
                name_list,
                name_list,
                '["x"]',
                {"z": "🎁", "a": [1]},
                True,
            ]
        )

    fields = {
        key: random_code_value()
        for key in ("productCode", "goodsCode", "rb:itemId", "tas:productCode")
    }
    fields |= {
        key: random_name_value()
        for key in (
            "productName",
            "goodsName",
            "name",
            "rb:itemName",
            "og:title",
            "Title",
        )
    }
    fields["og:url"] = rng.choice(
        ["https://shop.example/p/a", "https://shop.example/p/b/", "c", ["x/a", "y/b"]]
    )
    sampled_fields = {key: value for key, value in fields.items() if rng.random() < 0.8}
    payload = json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)
    malformed_payloads = [
        None,
        "",
        "{}",
        "null",
        payload[:-3],
        f"[{payload}]",
        f'{{"data": {payload}}}',
        payload + "}",
        payload.replace('"', "'"),
    ]
    return payload if rng.random() < 0.85 else rng.choice(malformed_payloads)


def _random_log(rng: Random) -> Record:
    return {
        "maid": rng.choice(DEVICES),
        "info": None if rng.random() < 0.02 else {"siteseq": rng.choice(SITES)},
        "userid": rng.choice([*USERS, None, None, None]),
        "custid": rng.choice(["c", "", None]),
        "timestamp": (
            _random_timestamp(rng, _random_datetime(rng))
            if rng.random() < 0.9
            else rng.choice(BAD_TIMESTAMPS)
        ),
        "logtype": rng.choice([*LOG_TYPES, "", None]),
        "custom": _random_payload(rng),
        "yyyymm": rng.choice([201903, 201904, 201906]),
    }


def _generate_bot_logs(rng: Random) -> list[Record]:
    """Generate bursts of around thirty events per minute that cross an hour boundary."""
    return [
        {
            **_random_log(rng),
            "maid": f"robot{event_count}",
            "info": {"siteseq": "1"},
            "timestamp": _random_timestamp(
                rng, START + timedelta(seconds=1740 + rng.randrange(120))
            ),
        }
        for event_count in (45, 55, 70)
        for _ in range(event_count)
    ]


def _generate_linked_logs(rng: Random) -> list[Record]:
    """Generate a chain of linked accounts and devices, plus devices shared by exactly 20 and 21 accounts."""
    links = [
        (f"chain{(step * 7) % 31}", f"hop{step + hop}")
        for step in range(31)
        for hop in (0, 1)
    ]
    links += [
        (f"shared{account_count}", f"member{i}")
        for account_count in (20, 21)
        for i in range(account_count)
    ]
    return [
        {**_random_log(rng), "info": {"siteseq": "2"}, "maid": maid, "userid": userid}
        for maid, userid in links
    ]


def _random_category_row(rng: Random) -> Record:
    return {
        "shopping_id": rng.choice([*SHOPS, None]),
        "item_code": rng.choice(CODES),
        "intg_id": rng.choice(["G1", "G2", "G3", "", None]),
        "item_name": _random_name(rng),
        **{
            level: rng.choice(CATEGORY_NAMES)
            for level in (*SHOP_CATEGORY_PATH, *COMMON_CATEGORY_PATH)
        },
    }


def _generate_similar_items(rng: Random) -> list[Record]:
    """Generate items with near-duplicate names of varying length that differ by a few words."""
    tokenized_names = [
        [word for word in WORDS[: rng.randint(3, 14)] if rng.random() < 0.9]
        for _ in range(150)
    ]
    return [
        {
            **_random_category_row(rng),
            "item_code": f"n{i}",
            "item_name": " ".join(words),
            "intg_id": rng.choice([None, "G"]),
        }
        for i, words in enumerate(tokenized_names)
    ]


def _random_category_update(rng: Random, update_id: int) -> Record:
    updated_at = START + timedelta(hours=rng.randrange(3))
    return {
        **_random_category_row(rng),
        "update_id": update_id,
        "updated_at": updated_at,
        "is_deleted": rng.random() < 0.3,
    }


def _random_activity_row(rng: Random) -> Record:
    event_time = _random_datetime(rng)
    return {
        **_random_category_row(rng),
        "user_id": rng.choice(USERS),
        "shopping_id": rng.choice(SHOPS),
        "transaction_date": (
            f"{event_time:%Y-%m-%d}" if rng.random() < 0.95 else rng.choice(BAD_DATES)
        ),
        "transaction_time": (
            f"{event_time:%H:%M:%S}" if rng.random() < 0.95 else rng.choice(BAD_TIMES)
        ),
        "log_type": rng.choice(LOG_TYPES),
    }


def _random_basket(rng: Random) -> list[Record]:
    purchase = {**_random_activity_row(rng), "log_type": "purchase"}
    return [
        {**purchase, "item_code": code} for code in rng.sample(CODES, rng.randint(2, 9))
    ]


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    """Add exact duplicates and duplicates with a different category."""
    recategorised_rows = [
        {**row, rng.choice(COMMON_CATEGORY_PATH): "Other"}
        for row in rng.sample(rows, len(rows) // 10)
    ]
    return rows + recategorised_rows + rng.sample(rows, len(rows) // 10)
