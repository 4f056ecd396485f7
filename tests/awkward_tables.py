"""Small input tables full of awkward rows. All content is made up for the tests, the broken JSON too."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from tests.support import timestamp_at, make_record

# One hot key, near-duplicates, and values at and over the length limits, including non-BMP characters.
USERS = ["guest"] * 8 + [
    "ann",
    "Ann",
    "ann ",
    "é",
    "e\u0301",
    "0",
    "#1",
    "🔑" * 50,
    "new",
    "x" * 51,
]
ACTIONS = ["login", "view_item", "add_to_cart", "purchase"] * 3 + [
    "Login",
    "検索",
    "unseen",
    "y" * 51,
]
DEVICES = ["web"] * 4 + [None, "", " web", 'a,"b"\n', "📱" * 100, "d" * 101]
LOCATIONS = ["Oslo"] * 6 + [None, "", "l" * 101]

# Offsets that produce ties, and gaps exactly at and just over one minute and 30 minutes.
_MICROSECOND_OFFSETS = [
    0,
    0,
    1,
    59_999_999,
    60_000_000,
    1_800_000_000,
    3_600_000_001,
    8_999_999_999,
    9_000_000_000,
    86_399_999_999,
]
_DAY_OFFSETS = [0, 0, 0, 0, 1, 1, 2, -1, -7, -8, -20, -28, 14, 15, -19792, -19793, 3650]

_MALFORMED_LINES = [
    "",
    "null",
    "17",
    '"text"',
    "[]",
    '[{"user_id":"inner"}]',
    '{"user_id":"cut',
    "timed out",
    "{}",
]
_EXTRA_TIMESTAMPS = [
    *[
        "2024-03-10T02:30+0530",
        "2024-03-10 02:30:00.123456789-0800",
        " 3/10/2024 ",
        "12/1/2024",
        "2024/03/10",
    ],
    *[
        "2024/03/10 02:30:00",
        "2024/03/10 02:30",
        "2/30/2024",
        "1/2/1500",
        "2024-03-10+0530",
        "2024/3/10",
        "now",
    ],
]
_MALFORMED_FILES = [
    "",
    "[]",
    "[ ]\n",
    "{}",
    "null",
    "0",
    '""',
    "17",
    '[{"user_id":',
    "<html>",
    '[{"user_id":null}]',
]


def build_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_event_time():
        return timestamp_at(
            days=pick(_DAY_OFFSETS), microseconds=pick(_MICROSECOND_OFFSETS)
        )

    def random_record():
        metadata = {"device": pick(DEVICES), "location": pick(LOCATIONS)}
        record = make_record(
            user_id=pick(USERS),
            action_type=pick(ACTIONS),
            timestamp=random_event_time().isoformat(),
            metadata=metadata,
        )
        edge_case_overrides = [
            {"user_id": pick([None, "", 0, False, [], 12, 1.5, True])},
            {
                "action_type": pick([{}, ["click"], "false"]),
                "timestamp": pick([None, "20240310"]),
            },
            {
                "timestamp": pick(
                    [
                        "now",
                        "2024-02-30",
                        "Mar 10, 2024",
                        "03/10/2024 2:30 AM",
                        1710037800000000999,
                    ]
                )
            },
            {
                "metadata": pick(
                    [None, 5, '{"device":"web"}', {}, {"screen": None, "device": False}]
                )
            },
            {
                pick(["extra", "device", "is_processed", "#odd"]): pick(
                    [None, True, '},{"']
                )
            },
        ]
        return {**record, **pick(edge_case_overrides + [{}] * 10)}

    def random_line():
        return (
            pick(_MALFORMED_LINES)
            if rng.random() < 0.1
            else json.dumps(random_record(), ensure_ascii=rng.random() < 0.5)
        )

    def random_file_body():
        elements = [random_record() for _ in range(rng.randint(1, 5))] + pick(
            [[]] * 4 + [[None, "{}", 3, [{}], True]]
        )
        return json.dumps(elements, indent=pick([None, 2]))

    def random_arrival_time():
        return timestamp_at(days=rng.randrange(3), hours=pick([0, 2, 23]))

    def add_duplicates(values):
        return (
            values
            + rng.choices(values, k=len(values) // 4)
            + [values[0]] * (len(values) // 2)
        )

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.05 else value for value in row)

    users = [(3 * n + 1, name) for n, name in enumerate(dict.fromkeys(USERS[:-2]))] + [
        (2**40, "idle")
    ]
    actions = [
        (2 * n + 1, name) for n, name in enumerate(dict.fromkeys(ACTIONS[:-2]))
    ] + [(40, "unused")]
    user_keys = {name: key for key, name in users}
    action_keys = {name: key for key, name in actions}

    events = [("guest", "view_item", timestamp_at(hours=2.5), "web", None)]
    events += [
        (
            pick(USERS),
            pick(ACTIONS),
            random_event_time(),
            pick(DEVICES),
            pick(LOCATIONS),
        )
        for _ in range(400)
    ]
    staging_rows = []
    for user, action, event_time, device, location in add_duplicates(events):
        is_too_long = (
            max(len(user), len(action)) > 50
            or max(len(device or ""), len(location or "")) > 100
        )
        load_ts = timestamp_at(days=1 if is_too_long else rng.randrange(4)) + timedelta(
            minutes=pick([0, 150])
        )
        staging_rows.append(
            (
                user,
                action,
                event_time,
                device,
                location,
                pick([True, True, False, False, None]),
                load_ts,
            )
        )

    # Events with unknown users or actions become orphan facts, with keys just above each dimension's maximum.
    fact_keys = rng.sample(range(2**33, 2**33 + 5000), len(staging_rows))
    facts = [
        (
            key,
            user_keys.get(user, 2**40 + 1),
            action_keys.get(action, 41),
            event_time,
            device,
            location,
        )
        for key, (user, action, event_time, device, location, is_processed, _) in zip(
            fact_keys, staging_rows
        )
        if rng.random() < (0.95 if is_processed else 0.3)
    ]
    lake_facts = [
        inject_nulls((pick([fact[0]] * 9 + [7]), *fact[1:])) for fact in facts[5:]
    ]
    chained_users = [
        (100 + (n * 7 + step * 7) % 23, f"chained {n}")
        for n in range(20)
        for step in (0, 1)
    ]
    lake_users = (
        users[1:]
        + [
            (1, "guest"),
            (0, "guest"),
            (99, "guest"),
            (4, "twin"),
            (None, "ann"),
            (5, None),
        ]
        + chained_users
    )

    bodies = add_duplicates([random_file_body() for _ in range(30)] + _MALFORMED_FILES)
    lines = add_duplicates(
        [json.dumps(make_record(user_id="guest"))] + [random_line() for _ in range(300)]
    )
    bulk_json = json.dumps(
        [make_record(timestamp=text) for text in _EXTRA_TIMESTAMPS]
        + [None, make_record(), {"timestamp": "1/2/2024"}]
    )
    return {
        "bulk_files": [
            (2**33 + n, "bulk.json", timestamp_at(), body)
            for n, body in enumerate([bulk_json, bulk_json, bulk_json[:-1]])
        ],
        "landing_files": [
            (n - 1, pick(["a/x.json", "../x"]), random_arrival_time(), body)
            for n, body in enumerate(bodies)
        ],
        "raw_logs": [
            (n, pick(["a.jsonl", "A.jsonl"]), random_arrival_time(), text)
            for n, text in enumerate(lines)
        ],
        "error_records": [
            (n, random_arrival_time(), text)
            for n, text in enumerate(rng.sample(lines, 150))
        ],
        "stg_logs": staging_rows,
        "dim_users": users,
        "dim_actions": actions,
        "fact_user_actions": facts,
        "lake_users": add_duplicates(lake_users),
        "lake_actions": actions
        + [(1, "login"), (3, "y" * 51), (None, "login"), (42, None)],
        "lake_facts": add_duplicates(lake_facts),
    }
