"""Small synthetic test datasets in which nearly every row is an edge case.

Ids come from tiny pools, so they repeat and collide; timestamps fall on day and window boundaries;
and any non-key value may be null, empty or extreme.
"""

import hashlib
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exportlake.sources.datasets import SCHEMAS

CUSTOMER_IDS = (
    ["guest"] * 6 + [f"c{n}" for n in range(9)] + ["C1", "é", "😀", "\uffff", "", None]
)
ORDER_IDS = [f"o{n}" for n in range(45)] + ["hot"] * 8 + ["o1 ", "", None]
ITEM_IDS = [f"{n}i" for n in range(14)] + ["0i"] * 4 + ["😀", "\uffff", "", None]
NAMES = ["Ada", "Ada", "Bo", 'q"uote\n', "Ünï", "", None]
EMAILS = [f"p{n}@example.com" for n in range(150)] + [
    " P1@Example.com ",
    "É@x",
    "é@x",
    " ",
    "",
    None,
] * 12
PRICES = [
    *map(Decimal, ["4.00", "4.00", "5.00", "3.00", "0.01", "0.00", "-2.50", "9999.99"]),
    None,
]
QUANTITIES = [*map(Decimal, [1, 1, 1, 2, 0, -1, 9_999_999_999]), None]
CATEGORIES = ["Books", "Books", "Clothing", "Electronics", "books", "Other", "", None]
ENTITY_TYPE_VALUES = (
    ["CUSTOMER"] * 2 + ["ORDER"] * 6 + ["ORDER_ITEM"] * 8 + ["order", "ORDER ", None]
)
DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-29",
    "2025-01-30",
    "2025-02-01",
    "2025-02-28",
    "2025-03-11",
    "2025-03-14",
]
DATES = [
    f"{day}T{time_of_day}Z"
    for day in DAYS
    for time_of_day in ("00:00:00.000", "15:00:00.000", "23:59:59.999")
] + [
    *(
        "2025-02-30T10:00:00.000Z",
        "2025-02-28T24:00:00.000Z",
        "2025-02-28T23:59:60.000Z",
    ),
    *(
        "2025-02-28T10:00:00.000Z\n",
        "2025-03-14T10:00:00Z",
        "2025-03-14T10:00:00.000z",
        "",
        None,
    ),
]
TIMES = [
    datetime(2025, 3, day, tzinfo=UTC) + timedelta(minutes=minutes, microseconds=micros)
    for day in (11, 12, 14, 15, 16, 17)
    for minutes, micros in (
        (0, -1),
        (0, 0),
        (30, 0),
        (60, 1),
        (900, 0),
        (1200, 0),
        (1410, 0),
    )
]
EXPORT_IDS = ["e1", "e10", "e2", "e3", "E4", "e 5", "_e.6", "é%7", "*", "data"]
CELL_VALUES = [
    *(
        "1",
        "-0",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        " 1",
        "1\n",
        "+1",
        "١",
    ),
    *(
        "1.5E7",
        "-4.25",
        "1e999",
        "NaN",
        ".5",
        "1.",
        "true",
        "TRUE",
        "false",
        'a"b\n',
        "",
        None,
    ),
    *(
        "2025-03-01",
        "2025-02-30",
        "2025-03-01 09:05:00.000",
        "2025-03-01 24:00:00.000",
        "2025-03-01T09:05:00.000",
    ),
    *(
        "[]",
        " [1,\n2] ",
        "[1] x",
        "[1],[2]",
        "[1,]",
        "['a']",
        "[NaN]",
        "{}",
        "[[1],null]",
        '["a\tb"]',
    ),
    r'[{"item_name":"a\"\u00e9","quantity":2,"price":1e2},{"item_name":7,"quantity":2.0,"price":"1"}]',
    r'[{"quantity":2147483648,"price":-3,"item_name":null},"{\"price\":1}",[{"price":1}],{"Price":1}]',
    '[{"quantity":1,"quantity":-5,"item_name" : "s","price":true,"x":{"price":2}},{"quantity":1e1}]',
]
COLUMN_TYPES = (
    "boolean char varchar string tinyint smallint integer bigint array float double decimal date timestamp"
).split()


def write(output_dir: Path, datasets: dict[str, list]) -> Path:
    """Write every dataset as Parquet. Those missing from `datasets` are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in datasets.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return output_dir


def generate_datasets(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def deduplicate_by_key(rows, key_length):
        return list({row[:key_length]: row for row in rows}.values())

    def shuffle_with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) + len(rows) // 4
        )

    def make_or_none(factory):
        return factory() if rng.random() < 0.7 else None

    def make_order_image():
        return (
            *(
                pick(CUSTOMER_IDS),
                pick(DATES),
                pick(ENTITY_TYPE_VALUES),
                pick(ORDER_IDS),
                pick(EMAILS),
                pick(NAMES),
            ),
            *(pick(ITEM_IDS), pick(NAMES), pick(PRICES), pick(QUANTITIES)),
        )

    def make_order_key(image):
        customer, order, item = (
            f"{prefix}#{image[index]}"
            for prefix, index in (("CUSTOMER", 0), ("ORDER", 3), ("ORDER_ITEM", 6))
        )
        keys = {
            "CUSTOMER": (customer, customer),
            "ORDER": (customer, order),
            "ORDER_ITEM": (order, item),
        }
        return keys.get(image[2]) or pick(list(keys.values()))

    def make_order_row():
        image = make_order_image()
        return (
            *make_order_key(image if rng.random() < 0.85 else make_order_image()),
            *image,
        )

    def make_duplicate_checkout(order_id):
        order = ("c1", DATES[0], "ORDER", order_id, *[None] * 6)
        line = (
            None,
            None,
            "ORDER_ITEM",
            order_id,
            None,
            None,
            None,
            pick(NAMES),
            None,
            pick(QUANTITIES[:4]),
        )
        return [(*make_order_key(image), *image) for image in (order, line)]

    def make_item_image():
        return pick(CATEGORIES[:3] + [None]), pick(["pen", None]), pick(PRICES)

    def make_order_line():
        return pick(ITEM_IDS), pick(NAMES), pick(PRICES), pick(QUANTITIES)

    def make_item_key():
        return pick(ITEM_IDS + [f"new{n}" for n in range(8)]) or ""

    snapshot = [make_order_row() for _ in range(450)] + [
        row for n in range(8) for row in make_duplicate_checkout(f"d{n}")
    ]
    order_changes = [
        (
            pick(EXPORT_IDS),
            *pick(snapshot[:120])[:2],
            pick(TIMES),
            make_or_none(make_order_image),
            make_or_none(lambda: make_or_none(make_order_image)),
        )
        for _ in range(500)
    ]
    item_changes = [
        (
            pick(EXPORT_IDS),
            make_item_key(),
            pick(TIMES),
            make_or_none(make_item_image),
            make_or_none(make_item_image),
        )
        for _ in range(220)
    ]
    requests = [
        (
            n,
            pick(TIMES),
            pick(ORDER_IDS),
            pick(CUSTOMER_IDS),
            pick(NAMES),
            pick(EMAILS),
            pick(DATES[18:]),
        )
        + (
            make_or_none(
                lambda: [
                    make_order_line() if rng.random() < 0.95 else None
                    for _ in range(rng.randrange(4))
                ]
            ),
        )
        for n in range(200)
    ]
    ops = ["put", "update", "delete"] * 3 + ["PUT", None]
    item_writes = [
        (
            n,
            pick(TIMES),
            pick(ops),
            pick(ITEM_IDS + ["new"]),
            *make_item_image(),
            pick(NAMES),
        )
        for n in range(260)
    ]
    runs = [
        (
            export_id + suffix,
            table,
            pick(["INCREMENTAL_EXPORT"] * 8 + ["FULL_EXPORT"]),
            pick(TIMES),
            pick([None, None, pick(TIMES)]),
        )
        for export_id in EXPORT_IDS
        for table, suffix in (("CustomerOrder", ""), ("Item", "i"))
    ]
    return {
        "customer_order": deduplicate_by_key(snapshot, 2),
        "item_catalog": deduplicate_by_key(
            [
                (
                    make_item_key(),
                    pick(CATEGORIES),
                    pick(NAMES),
                    pick(PRICES),
                    pick(NAMES),
                )
                for _ in range(25)
            ],
            1,
        ),
        "order_changes": shuffle_with_duplicates(deduplicate_by_key(order_changes, 3)),
        "item_changes": shuffle_with_duplicates(deduplicate_by_key(item_changes, 2)),
        "item_snapshots": deduplicate_by_key(
            [
                (pick(TIMES[::11]), make_item_key(), *make_item_image())
                for _ in range(90)
            ],
            2,
        ),
        "export_runs": runs,
        "order_requests": shuffle_with_duplicates(requests),
        "item_writes": shuffle_with_duplicates(item_writes),
        **_exports(rng),
        **_generate_query_results(rng),
        **_generate_archive(rng),
    }


def _exports(rng: random.Random) -> dict[str, list]:
    pick = rng.choice

    def make_struct(**choices):
        fields = [
            f"{pick([name] * 9 + [repr(name)])}:{pick(values)}"
            for name, values in choices.items()
            if rng.random() < 0.93
        ]
        return "{" + ",".join(rng.sample(fields, len(fields))) + "}"

    def make_image():
        ids = ['"a"', '"b"', '"\\xe9"', '""', "null"]
        return make_struct(
            **dict.fromkeys(
                ("PK", "SK", "customerId", "orderId", "itemId", "name", "email"), ids
            ),
            ENTITY_TYPE=['"CUSTOMER"', '"ORDER"', '"ORDER_ITEM"'],
            date=[f'"2025-03-{day}T23:59:59.999Z"' for day in (10, 11, 12, 32)],
            price=["1.005", "2d1", "-7.", "null.decimal"] * 8 + ['"1"', "1d8"],
            quantity=["1", "2.5", "9999999999."],
            extra=[
                "true",
                "set::[1]",
                "{price:true}",
                "{{aGk=}}",
                "sym",
                "[[[1]]]",
                '"a\rb"',
            ],
        )

    def make_change_record():
        return "{Record:%s}" % make_struct(
            Metadata=[
                f"{{WriteTimestampMicros:{pick(['1736140403588124.', '-1', '1736240403588124', 'null'])}}}"
            ],
            Keys=[make_image()],
            OldImage=[make_image(), "null"],
            NewImage=[make_image(), make_image(), "{}", "null"],
        )

    def maybe_corrupt(line):
        return pick([line] * 20 + [line[: len(line) // 2], "", " \t", "{Other:{}}"])

    tables = ["CustomerOrder"] * 4 + ["Item"] * 2 + ["item", "x/Item"]
    lines = []
    for line_no in range(1, 1500):
        folder = f"{pick(tables)}/AWSDynamoDB/{pick(EXPORT_IDS[3:] + ['data', '..'])}"
        name = pick(["data/a.ion.gz", "data/sub/_b", "data/c", "other/d"])
        line = (
            make_change_record()
            if folder.endswith("/data")
            else f"$ion_1_0 {{Item:{make_image()}}}"
        )
        lines += [
            (f"{folder}/{name}", line_no, maybe_corrupt(line)),
            (f"{folder}/{name}2", line_no, line),
        ][: pick([1, 1, 2])]
    files = ["manifest-files.json"] * 3 + [
        "x/old-manifest-files.json",
        "manifest-files.json ",
        "_started",
    ]
    bucket_events = [
        (
            f"{pick(tables)}/AWSDynamoDB/{pick(EXPORT_IDS + ['', '..'])}/{pick(files)}",
            pick(TIMES[:12]),
        )
        + (pick(["FULL_EXPORT", "INCREMENTAL_EXPORT", "other"]),)
        for _ in range(220)
    ]
    return {"export_lines": lines, "bucket_events": bucket_events}


def _generate_query_results(rng: random.Random) -> dict[str, list]:
    """Generate one query per column type with every cell value, plus small queries that may convert successfully."""
    pick = rng.choice
    names = [
        "a_b",
        "A b",
        "_col0",
        "itemId",
        "x__9y_",
        "größe",
        "😀k",
        "_",
        "K\u212a",
        "",
        None,
    ]
    runs = [
        (f"all {column_type}", "SUCCEEDED", TIMES[0], None, [("v", column_type)])
        for column_type in COLUMN_TYPES + ["map", "ARRAY", None]
    ]
    rows = [
        (run[0], row_no, [cell])
        for run in runs
        for row_no, cell in enumerate(["v", *CELL_VALUES])
    ]
    for query_id in [f"q/{n}" for n in range(40)] + [""]:
        columns = [
            (pick(names), pick(COLUMN_TYPES + ["varchar"] * 20))
            for _ in range(rng.randrange(4))
        ]
        state = pick(["SUCCEEDED"] * 8 + ["FAILED", "succeeded"])
        runs.append(
            (
                query_id,
                state,
                TIMES[0],
                None,
                pick([columns] * 8 + [None, [None, *columns]]),
            )
        )
        for row_no in range(-1, rng.randrange(4)):
            rows.append(
                (
                    query_id,
                    row_no,
                    pick([rng.choices(CELL_VALUES, k=rng.randrange(5))] * 9 + [None]),
                )
            )
    return {"query_runs": runs, "result_rows": rows + [("no such query", 1, ["x"])]}


def _generate_archive(rng: random.Random) -> dict[str, list]:
    """Generate snapshots and contiguous, overlapping or gapped export windows, with every kind of file fault."""
    pick = rng.choice
    base_time = datetime(2025, 2, 3, tzinfo=UTC)
    # Each entry is an export's (window start hour, window end hour, injected fault).
    schedule = [
        *(
            (None, 2, "altered"),
            (None, 10, ""),
            (None, 30, "lost"),
            (None, 50, "unfinished"),
        ),
        *(
            (0, 8, ""),
            (8, 20, ""),
            (20, 25, ""),
            (20, 40, ""),
            (40, 45, "unfinished"),
            (40, 60, ""),
        ),
        *((60, 70, "cut"), (70, 80, ""), (90, 85, "")),
    ]

    def make_image(key):
        extra = pick(
            [
                "",
                ",tags:set::[1,{NewImage:{a:1}}]",
                ',note:"}},NewImage:{"',
                " , b : {{aGk=}} ",
            ]
        )
        return f'{{PK:{key},SK:"s",itemId:{key},price:{rng.randrange(999)}.5{extra}}}'

    def make_line(key_no, start_hour, end_hour):
        key = pick([f'"k{key_no}"'] * 12 + ["null"])
        if start_hour is None:
            return f"$ion_1_0 {{Item:{make_image(key)}}}"
        micros = (
            int(
                (
                    base_time + timedelta(hours=rng.uniform(start_hour, end_hour))
                ).timestamp()
            )
            * 10**6
        )
        metadata = f"Metadata:{{WriteTimestampMicros:{pick([micros] * 12 + ['null'])}}}"
        new_image = pick(
            [f",NewImage:{make_image(key)}"] * 6
            + [f", 'NewImage' : {make_image(key)} ,", "", ",NewImage:{}"]
        )
        return f"{{Record:{{{metadata},Keys:{make_image(key)}{pick(['', f',OldImage:{make_image(key)}'])}{new_image}}}}}"

    exports = []
    files = [("stray/empty", "no such export", 0, None)]
    lines = [("../stray", 7, "a\rb")]
    for table, (export_no, (start_hour, end_hour, fault)) in product(
        ("CustomerOrder", "Item"), enumerate(schedule)
    ):
        export_id = f"{EXPORT_IDS[export_no % 8]}-{export_no}{table[0]}"
        window_end = base_time + timedelta(hours=end_hour)
        export_type = "FULL_EXPORT" if start_hour is None else "INCREMENTAL_EXPORT"
        window_start = (
            None if start_hour is None else base_time + timedelta(hours=start_hour)
        )
        exports.append(
            (
                export_id,
                table,
                export_type,
                window_end,
                window_start,
                None if fault == "unfinished" else window_end,
            )
        )
        folder = (
            f"{table}/AWSDynamoDB/{export_id + '/' if start_hour is None else ''}data"
        )
        for part, key in enumerate(
            [
                f"{folder}/{export_no}.ion.gz",
                f"{folder}/_{export_no}/.b",
                f"{table}/{export_no}",
            ]
        ):
            intact_lines = [
                make_line(n, start_hour, end_hour)
                for n in rng.sample(range(part, 60, 3), 12)
            ]
            texts = [pick([text] * 15 + [text[:30], " "]) for text in intact_lines]
            checksum = hashlib.md5(
                "".join(f"{text}\n" for text in texts).encode()
            ).hexdigest()
            if (fault, part) != ("unfinished", 0):
                files.append(
                    (
                        key,
                        export_id,
                        None if part == 1 else len(texts),
                        None if part == 2 else checksum,
                    )
                )
            stored_lines = {"lost": [], "cut": texts[:5], "altered": texts[::-1]}.get(
                fault if part == 0 else "", texts
            )
            lines += [
                (key, 3 * line_no, text)
                for line_no, text in enumerate(stored_lines, start=1)
            ]
    return {
        "archive_exports": exports,
        "archive_files": files,
        "archive_lines": rng.sample(lines, len(lines)),
    }
