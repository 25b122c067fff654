"""Generate a small random warehouse full of edge cases that the schema allows.

It includes ties, hot keys, unmatched foreign keys, duplicate names, negative amounts and reversed
date ranges. All data, including the malformed CSV text, is synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from kickstand.schema import STAR_TABLES
from tests import building as make

FIRST_DAY = date(2023, 12, 1)

EDGE_CASE_STRINGS = [
    "Ana",
    "ana",
    " Ana ",
    "Añá",
    "An\u0303a",
    'O"Neil, Jr.',
    '"',
    "李",
    "😀x",
    "a\\b",
    "#c",
]
EDGE_CASE_LITERALS = [
    *[
        "",
        " 1",
        "1 ",
        "+1",
        "-1",
        "-0",
        "2.0",
        "2.50",
        "2.",
        ".5",
        "1e3",
        "٣",
        "007",
        "0",
    ],
    *[
        "32767",
        "32768",
        "2147483648",
        "9223372036854775808",
        "0.004",
        "-0.004",
        "9999999999.995",
    ],
    *[
        "true",
        "True",
        "2024-02-29",
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 24:00:00",
        "E",
        "ES  ",
    ],
    *["Completed", "20240230", "20240601", "20240101", *EDGE_CASE_STRINGS],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    calendar = [day for day in make.days(FIRST_DAY, 450) if rng.random() < 0.95]
    bookings = [_random_booking(rng, n) for n in rng.sample(range(-20, 900), 500)]
    bookings += [bookings[n % 3] | {"rental_id": 1000 + n} for n in range(150)]
    return {
        "dim_province": [
            make.province(n, province_name=name, autonomous_community=community)
            for n, (name, community) in enumerate(
                [
                    ("Ávila", "West"),
                    ("Zamora", "West"),
                    ("Zamora", "East"),
                    ("Zamora", "East"),
                ],
                1,
            )
        ],
        "dim_calendar": calendar,
        "dim_channel": [
            make.channel(n, channel_name=name) for n, name in enumerate("WwWx", 1)
        ],
        "dim_payment_method": [make.payment_method(n) for n in (1, 2)],
        "dim_promo": [
            make.promo(1),
            make.promo(2, code="NO_PROMO"),
            make.promo(3, code="DEMO5"),
        ],
        "dim_branch": [
            make.branch(
                n, branch_name=f"Branch {n % 25}", province_id=_random_key(rng, 4)
            )
            for n in range(1, 31)
        ],
        "dim_motorcycle": [_random_motorcycle(rng, n) for n in range(1, 41)],
        "dim_customer": [_random_customer(rng, n) for n in range(1, 81)],
        "fact_rental": bookings,
        "csv_lines": _random_deliveries(rng),
        "manual_rows": [_random_entry(rng, n) for n in range(500)],
        "rental_changes": _random_changes(rng),
    }


def _random_key(rng: Random, max_key: int) -> int:
    """Return a skewed foreign key: hot key 1 a third of the time, occasionally an unmatched key."""
    return rng.choices([1, rng.randint(1, max_key), 9999], [33, 64, 3])[0]


def _random_amount(rng: Random) -> Decimal:
    return (
        Decimal(rng.choice([0, 1, 50, 10000, 10000, -250, rng.randint(1, 99999)])) / 100
    )


def _random_motorcycle(rng: Random, motorcycle_id: int) -> dict:
    return make.motorcycle(
        motorcycle_id,
        brand=rng.choice(["A", "A B", "Á"]),
        model=rng.choice(["B C", "C"]),
        category=rng.choice(["scooter", "manual", "Manual"]),
        status=rng.choice(["available", "unavailable", "sold"]),
    )


def _random_customer(rng: Random, customer_id: int) -> dict:
    email_suffix = rng.randint(1, 150)
    phone_suffix = rng.randint(100, 160)
    emails = [
        f"c{email_suffix}@mail.example",
        f" C{email_suffix}@Mail.example ",
        " ",
        "é@x",
        "É@x",
    ]
    return make.customer(
        customer_id,
        first_name=rng.choice(EDGE_CASE_STRINGS),
        email=rng.choices(emails, [10, 5, 1, 1, 1])[0],
        phone=rng.choice(
            [None, "n/a", "123456", f"+999 0{phone_suffix}", f"(999) 0-{phone_suffix}"]
        ),
        is_tourist=rng.random() < 0.4,
        created_date_key=make.to_date_key(FIRST_DAY + timedelta(rng.randint(0, 90))),
    )


def _random_booking(rng: Random, rental_id: int) -> dict:
    booking_date = FIRST_DAY + timedelta(
        rng.choice([40, rng.randint(0, 100), rng.randint(0, 430)])
    )
    pickup_date = booking_date + timedelta(rng.randint(0, 6))
    return_date = pickup_date + timedelta(rng.choice([-2, 0, 1, 2, 3, 9, 70]))
    return make.booking(
        rental_id,
        customer_id=_random_key(rng, 70),
        motorcycle_id=_random_key(rng, 35),
        branch_pickup_id=_random_key(rng, 26),
        branch_return_id=_random_key(rng, 28),
        channel_id=_random_key(rng, 4),
        payment_method_id=_random_key(rng, 2),
        promo_id=rng.choice([None, None, 1, 2, 77]),
        booking_date_key=make.to_date_key(booking_date),
        pickup_date_key=make.to_date_key(pickup_date),
        return_date_key=make.to_date_key(return_date),
        rental_days=rng.choice([0, 2, 3, 7, 8]),
        daily_rate=_random_amount(rng),
        subtotal=_random_amount(rng),
        discount_amount=rng.choice([0, 0, _random_amount(rng)]),
        tax_amount=_random_amount(rng),
        total_amount=_random_amount(rng),
        deposit_amount=_random_amount(rng),
        deposit_status=rng.choice(["held", "released", "Held"]),
        damage_fee=rng.choice([0, 0, _random_amount(rng)]),
        traffic_fines=rng.choice([0, 0, _random_amount(rng)]),
        status=rng.choices(
            ["completed", "active", "cancelled", "no_show", "cancelled "],
            [12, 2, 2, 1, 1],
        )[0],
    )


def _random_changes(rng: Random) -> list[dict]:
    changes = []
    for change_id in range(700):
        op = rng.choices(["insert", "update", "delete", "Insert"], [10, 10, 3, 1])[0]
        minutes = rng.choice(
            [30 * rng.randint(0, 150), 1440 * rng.randint(0, 3), rng.random() * 99]
        )
        row = make.change(change_id, op, _random_key(rng, 120), minutes)
        row["received_at"] += timedelta(hours=rng.choice([0, 24, 24.01, 700]))
        if op != "delete":
            booking = _random_booking(rng, 0)
            for column in ["customer_id", *rng.sample(list(booking)[1:], 5)]:
                row[column] = None if rng.random() < 0.05 else booking[column]
            row["status"] = rng.choice([row["status"], "active", "cancelled"])
        changes += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(changes)
    return changes


def _random_valid_row(rng: Random, table_name: str) -> dict:
    """Return a row that passes row-level validation but may violate key or unique constraints."""
    if table_name == "dim_calendar":
        return make.days(date(2024, 6, 1) + timedelta(rng.randint(0, 90)), 1)[0]
    build_row = getattr(
        make,
        "booking" if table_name == "fact_rental" else table_name.removeprefix("dim_"),
    )
    row_id = rng.randint(3, 110)
    return build_row(row_id) | {
        STAR_TABLES[table_name].key: rng.choice([row_id, row_id, row_id + 1])
    }


def _corrupt_row(rng: Random, row: dict) -> dict:
    cols_to_corrupt = rng.sample(list(row), rng.choice([0, 0, 1, 1, 2]))
    return row | {
        column: rng.choice([None, *EDGE_CASE_LITERALS]) for column in cols_to_corrupt
    }


def _random_entry(rng: Random, entry_id: int) -> dict:
    name = rng.choice([*STAR_TABLES, *["dim_customer", "dim_promo", "fact_rental"] * 3])
    entry = make.manual_entry(
        entry_id,
        name,
        _corrupt_row(rng, _random_valid_row(rng, name)),
        rng.choice([0, 1, 1.0101]),
    )
    cells = [cell for cell in entry["cells"] if rng.random() < 0.96]
    extra_cells = [
        {
            "column_name": rng.choice([None, "Status", *STAR_TABLES[name].columns]),
            "literal": "1",
        },
        None,
    ]
    cells += rng.sample(extra_cells, rng.choice([0, 0, 1, 2]))
    rng.shuffle(cells)
    return entry | {
        "cells": cells,
        "table_name": name if entry_id % 50 else name.upper(),
    }


def _random_malformed_lines(rng: Random, table_name: str) -> list[str | None]:
    lines = []
    for _ in range(150 if table_name == "fact_rental" else 40):
        row = _corrupt_row(rng, _random_valid_row(rng, table_name))
        line = make.csv_line(row.values())
        escaped_fields = [
            "" if value is None else str(value).replace('"', '""')
            for value in row.values()
        ]
        quoted = ",".join(f'"{field}"' for field in escaped_fields)
        malformed = [
            line[:-9],
            f"{line},",
            f'{line}"',
            f'"{line}',
            f"{line}\r",
            f"\ufeff{line}",
            " ",
        ]
        skipped = [None, "", ",".join(row)]
        lines += rng.choices(
            [[line], [line, quoted], [rng.choice(malformed)], [rng.choice(skipped)]],
            [12, 3, 3, 1],
        )[0]
    return lines


def _random_deliveries(rng: Random) -> list[dict]:
    valid = make.star(
        fact_rental=[make.booking(n, branch_pickup_id=1 + n % 3) for n in range(9)]
    )
    updated = make.star(
        dim_customer=[
            make.customer(n, first_name=name)
            for n, name in enumerate(EDGE_CASE_STRINGS, 1)
        ],
        fact_rental=[
            make.booking(n, promo_id="2.0", subtotal="1.005") for n in range(5, 20)
        ],
    )
    corrupted = {
        name: [*rows, *_random_malformed_lines(rng, name)]
        for name, rows in valid.items()
    }
    cascading_rejects = valid | {
        "dim_province": [make.province(1), make.province(2, province_name="")]
    }
    return make.csv_lines(
        {
            -3: {"dim_channel": ["\ufeffchannel_id,channel_name"]},
            1: valid,
            2: {"notes": ["no table of ours"]},
            5: corrupted,
            7: updated,
            8: cascading_rejects,
            9: {name: _random_malformed_lines(rng, name) for name in STAR_TABLES},
        }
    )[1:]
