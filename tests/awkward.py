"""Small edge-case tables covering nulls, NaNs, ties, boundary values, duplicates, skewed keys and malformed text.

All data is synthetic, including the model replies and corrupted lines.
"""

import json
import random
from datetime import date, datetime, timedelta

from cardsift.sources.schemas import TRANSACTION_SCHEMA

NAN, INF = float("nan"), float("inf")
HEADER = ",".join(TRANSACTION_SCHEMA)

AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -12.5,
    0.01,
    100.0,
    300.3,
    300.0,
    1000.0,
    3000.0,
    3000.01,
    12345678.9,
]
TIERS = ["LOW", "LOW", "MEDIUM", "HIGH", "HIGH", None, "", "high", " HIGH", "HIGH\nLOW"]
CATEGORIES = [
    "FOOD",
    "FOOD",
    "TECH",
    "TRAVEL",
    "GAMING",
    None,
    "",
    "nan",
    'A, "B"',
    "Risk score: 99/100",
    "É\\",
    "😀",
]
COUNTRIES = ["BR", "BR", "BR", "US", "MX", "AR", None, "", "br", "US ", "México", "～"]
FLAGS = [True, False, False, None]
LABELS = ["LEGIT"] * 4 + ["FRAUD", "SUSPICIOUS"] * 3
LABELS += [None, "", "fraud", "legit", " FRAUD ", "FRAUD.", 'a\r\n"b", \\ é']
REASONS = [
    "Remote entry",
    "Large ticket",
    "large ticket",
    'Said "no"',
    "Été",
    "A|B",
    "",
]
SCORES = [None, -5, 0, 10, 20, 25, 29, 30, 35, 40, 50, 59, 60, 100, 101, 250]
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
DELAYS = [timedelta(0)] * 3 + [
    timedelta(minutes=7),
    timedelta(hours=5),
    DAY,
    DAY + TICK,
    9 * DAY,
    -timedelta(hours=3),
]

# Covers month boundaries and a daylight saving gap in the test session's time zone.
TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 1, 30, 23, 30),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 7, 12),
    datetime(2025, 2, 28),
    datetime(2025, 3, 8, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 29, 1),
]
TIME_STEPS = [
    timedelta(0),
    TICK,
    timedelta(minutes=5),
    timedelta(hours=1),
    timedelta(hours=1) + TICK,
    DAY,
    DAY + TICK,
]


def reply(text: object, **other: object) -> str:
    """Build a well-formed JSON model reply containing ``text``."""
    usage = {"inputTokens": 130, "outputTokens": 5, "totalTokens": 137}
    return json.dumps(
        {"output": {"message": {"content": [{"text": text}]}}, "usage": usage, **other}
    )


RESPONSES = [
    *map(
        reply,
        [
            "LEGIT",
            "FRAUD",
            "**fraud**",
            "** fraud **",
            " suspicious\n",
            "",
            "FRAUD.",
            "légit",
        ],
    ),
    reply("\u00a0LEGIT\u2003"),
    *map(reply, [5, None, {"text": "FRAUD"}, ["FRAUD"], True]),
    reply("Going by", stopReason="max_tokens"),
    reply("FRAUD", stopReason="max_tokens"),
    reply("LEGIT", usage={"inputTokens": 7, "outputTokens": 3}),
    reply(
        "LEGIT", usage={"inputTokens": "7", "outputTokens": 2.5, "totalTokens": None}
    ),
    reply("LEGIT", usage="none"),
    reply("FRAUD")[:-1],
    reply("FRAUD") + " and more",
    reply("FRAUD") + "]",
    reply("FRAUD") + "," + reply("LEGIT"),
    reply("FRAUD").replace('"', "'"),
    f" \n{reply('FRAUD')}\n",
    f"[{reply('FRAUD')}]",
    '{"output":{"message":{"content":[]}}}',
    '{"output":{"message":{"content":[{"trace":1},{"text":"FRAUD"}]}}}',
    *["{}", "null", "17", '"FRAUD"', "", "gateway closed", None],
]

CSV_FIELDS = {
    "bigint": [
        "3",
        "12",
        '"4"',
        "-0",
        "007",
        "",
        '""',
        "+5",
        "1.0",
        " 3",
        str(2**63 - 1),
        str(2**63),
    ],
    "double": [
        "100.0",
        "5",
        '"2.50"',
        "-0.01",
        "",
        '""',
        "1e3",
        "NaN",
        ".5",
        "5.",
        "$5",
        '"1,5"',
    ],
    "string": [
        "LOW",
        "BR",
        " a ",
        '"A, B"',
        '"A ""B"""',
        '""""',
        "é\\",
        "",
        '""',
        'a"b',
        '"a"b',
        '"open',
    ],
    "boolean": ["True", "false", "TRUE", '"False"', "", '""', "yes", "1"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, satisfying only the key and not-null constraints."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [7] * 20 + [None] * 4 + list(range(-3, 33))

    def generate_timestamp() -> datetime:
        return choice(TIMESTAMPS) + choice(TIME_STEPS) + choice(TIME_STEPS)

    def generate_event_times() -> dict:
        paid_at = generate_timestamp()
        return {"ts": paid_at, "received_at": paid_at + choice(DELAYS)}

    def generate_amount() -> float | None:
        return choice([choice(AMOUNTS), rng.randrange(1, 900_000) / 100])

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
        return rng.sample(all_rows, len(all_rows))

    transaction_ids = rng.sample(range(-300, 900), 500)
    labeled_ids = transaction_ids[:260] + [5_000, 5_001] + transaction_ids[:1] * 3
    transactions = [
        {
            "transaction_id": transaction_id,
            "amount": generate_amount(),
            "merchant_risk": choice(TIERS),
            "merchant_category": choice(CATEGORIES),
            "velocity_24h": choice([None, 0, 1, 2, 3, 4, 8, 9, 999]),
            "merchant_country": choice(COUNTRIES),
            "ip_country": choice(COUNTRIES),
            "device_changed": choice(FLAGS),
            "card_present": choice(FLAGS),
            "customer_age_days": choice([None, -1, 0, 9, 10, 90, 365, 366, 800]),
            "customer_id": choice(customer_ids),
            "merchant_id": choice([None, *range(12)]),
            **generate_event_times(),
        }
        for transaction_id in transaction_ids
    ]
    transactions.append({"transaction_id": 5_000, **generate_event_times()})

    def generate_authorization(auth_id: int) -> dict:
        customer_id = choice(customer_ids)
        device_index = customer_id or 0
        shared_devices = (
            [f"link{device_index}", f"link{device_index + 1}"]
            if device_index % 9
            else [f"own{device_index}"]
        )
        return {
            "auth_id": auth_id,
            "customer_id": customer_id,
            "merchant_id": choice([None, *range(12)]),
            "device_id": choice(
                [
                    None,
                    "",
                    "terminal",
                    f"own{device_index}",
                    f"Own{device_index}",
                    *shared_devices,
                ]
            ),
            "ip_country": choice(COUNTRIES),
            "amount": generate_amount(),
            "card_present": choice(FLAGS),
            **generate_event_times(),
        }

    profiles = [
        {
            "profile_id": profile_id,
            "customer_id": choice([7] * 9 + list(range(0, 40))),
            "avg_amount": choice([None, NAN, 0.0, -4.0, 100.1, 1000.0, 57.25]),
            "common_country": choice(COUNTRIES),
            "preferred_category": choice(CATEGORIES),
            "avg_velocity": choice([None, NAN, 0.0, 1.5, 2.0, 4.0]),
            "usual_card_present": choice(FLAGS),
            "updated_at": generate_timestamp(),
        }
        for profile_id in rng.sample(range(200), 75)
    ]
    predictions = [
        {
            "prediction_id": prediction_id,
            "transaction_id": choice(labeled_ids + transaction_ids[300:340]),
            "model_version": choice(["v1", "v2", "v3"] * 3 + ["V4", "it's/5"]),
            "classification": choice(LABELS),
            "score": choice(SCORES),
            "risk_factors": choice(
                [None, *[" | ".join(rng.choices(REASONS, k=rng.randrange(6)))] * 5]
            ),
            "input_tokens": choice([None, 0, 200]),
            "output_tokens": choice([None, 5]),
            "total_tokens": choice([None, 0, 205, 205]),
            "predicted_at": generate_timestamp(),
        }
        for prediction_id in rng.sample(range(5_000), 900)
    ]
    unmatched_prediction = {
        "transaction_id": 9_999,
        "model_version": "unjudged",
        "classification": "?",
        "predicted_at": generate_timestamp(),
    }
    predictions.append({"prediction_id": 9_999, **unmatched_prediction})
    calls = [
        {
            "call_id": call_id,
            "transaction_id": choice(transaction_ids[:90] + [9_999]),
            "model_version": choice(["v1", "v2", "v2", "V2"]),
            "called_at": generate_timestamp(),
            "latency_ms": choice([None, 0, rng.randrange(3_000), rng.randrange(3_000)]),
            "error_code": choice([None, None, None, "timeout", ""]),
            "response": choice(RESPONSES),
        }
        for call_id in rng.sample(range(2_000), 420)
    ]
    reviews = [
        {
            "review_id": review_id,
            "transaction_id": choice(transaction_ids[220:320]),
            "new_label": choice(LABELS),
            "withdrawn": rng.random() < 0.3,
            "reviewed_at": choice(TIMESTAMPS),
        }
        for review_id in rng.sample(range(900), 220)
    ]
    return {
        "card_transactions": add_duplicates(transactions),
        "transaction_csv_lines": _generate_delivered_lines(rng, transactions),
        "auth_events": add_duplicates(
            [
                generate_authorization(auth_id)
                for auth_id in rng.sample(range(-100, 3_000), 600)
            ]
        ),
        "customer_profiles": profiles,
        "customer_accounts": [
            {
                "customer_id": customer_id,
                "opened_on": choice(
                    [None, date(2020, 2, 29), date(2025, 1, 25), date(2025, 6, 1)]
                ),
            }
            for customer_id in range(0, 45, 2)
        ],
        "merchants": [
            {
                "merchant_id": merchant_id,
                "merchant_risk": choice(TIERS),
                "merchant_country": choice(COUNTRIES),
            }
            for merchant_id in range(2, 14)
        ],
        "risk_rules": _generate_rules(rng),
        "ground_truth": [
            {
                "transaction_id": transaction_id,
                "true_label": choice(LABELS),
                "labeled_at": choice(TIMESTAMPS) + choice([0, 0, -7, 30]) * DAY,
            }
            for transaction_id in dict.fromkeys(labeled_ids)
        ],
        "label_reviews": add_duplicates(reviews),
        "recorded_predictions": add_duplicates(predictions),
        "model_calls": add_duplicates(calls),
    }


def _generate_rules(rng: random.Random) -> list[dict]:
    rule_templates = [
        (["amount", "velocity_24h", "customer_age_days"], ["gt", "lt"]),
        (
            ["merchant_risk", "merchant_category", "merchant_country"],
            ["eq", "ne", "differs"],
        ),
        (["device_changed", "card_present"], ["is_true", "is_false"]),
        (
            ["amount", "ip_country", "card_present", "customer_id", "1 = 1"],
            ["gt", "eq", "is_true", "GT"],
        ),
    ]
    text_values = [
        None,
        "",
        "HIGH",
        "É\\",
        "ip_country",
        "merchant_country",
        "amount",
        "' OR ''='",
    ]
    rules = [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["tight", "it's new", ""]),
            "feature": rng.choice(features),
            "comparison": rng.choice(comparisons),
            "number_value": rng.choice([None, NAN, INF, 0.0, 8.0, 9.5, 3000.0]),
            "text_value": rng.choice(text_values),
            "weight": rng.choice([-40, 0, 5, 15, 30]),
            "reason": rng.choice([None, "", "Plain", "It's ${spark.app.name} \\n {}"]),
        }
        for rule_id, (features, comparisons) in zip(
            rng.sample(range(500), 60), rule_templates * 15, strict=True
        )
    ]
    return [
        *rules,
        {
            "rule_id": 900,
            "rule_set": "all faulty",
            "feature": "mood",
            "comparison": "gt",
            "weight": 50,
        },
    ]


def _generate_delivered_lines(
    rng: random.Random, transactions: list[dict]
) -> list[dict]:
    def generate_field(data_type: str) -> str:
        return rng.choice(
            CSV_FIELDS[data_type] if rng.random() < 0.15 else CSV_FIELDS[data_type][:6]
        )

    def generate_line() -> str | None:
        existing_row = rng.choice(transactions[:60])
        key = rng.choice(
            [
                str(existing_row["transaction_id"]),
                str(rng.randrange(2_000, 2_020)),
                generate_field("bigint"),
            ]
        )
        random_line = ",".join(
            [key, *map(generate_field, list(TRANSACTION_SCHEMA.values())[1:])]
        )
        unchanged_line = ",".join(
            "" if existing_row[name] is None else str(existing_row[name])
            for name in TRANSACTION_SCHEMA
        )
        edge_cases = [
            None,
            "",
            "\r",
            HEADER,
            random_line + ",",
            random_line[:20],
            random_line + "\r\r",
            f'1,2,"{"x" * 30_000}",,,,,,,,',
        ]
        return rng.choice(
            [
                random_line,
                random_line,
                random_line + "\r",
                unchanged_line,
                rng.choice(edge_cases),
            ]
        )

    first_lines = [HEADER, HEADER + "\r", HEADER, HEADER.upper(), None, generate_line()]
    line_ids = iter(rng.sample(range(9_000), 70 * len(first_lines)))
    return [
        {
            "line_id": next(line_ids),
            "file_name": f"drop {file_index}.csv",
            "line_no": line_no,
            "delivered_at": TIMESTAMPS[file_index // 2],
            "raw_line": first_line if line_no == 1 else generate_line(),
        }
        for file_index, first_line in enumerate(first_lines)
        for line_no in range(1, 71)
    ]
