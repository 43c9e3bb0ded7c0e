"""Small test tables covering edge cases. All values, including the malformed CSV lines, are synthetic.

The data is skewed: a third of the rows share one item, outlet and price. Keys include null, empty, padded and non-ASCII
values, and pairs that collide when joined by an underscore. Numbers include null, NaN, zero, negatives and bin edges.
"""

import csv
import io
import math
import random
from datetime import UTC, datetime

from shelfcast.sources.tables import LABELLED_SCHEMA, UNLABELLED_SCHEMA

NAN = math.nan

EDGE_CASE_ITEMS = [
    None,
    "",
    "N",
    "nan",
    "nc01",
    " NC01",
    "NC01 ",
    'PN, "old"',
    "ÑN07",
    "🧃🧃1",
    "éx",
    "a_b",
    "a",
    "NA",
]
EDGE_CASE_OUTLETS = [None, "", "st01", "ST01 ", "c", "b_c", "nan", "#7", "back\\slash"]
OUTLET_TYPES = ["Grocery Store", "Town Market", "Superstore"]
EDGE_CASE_OUTLET_TYPES = ["grocery store", "Grocery Store ", None, "nan", "c", "b_c"]
ITEM_TYPES = [
    "Tea, Coffee",
    'Flatbreads 8"',
    "Purées",
    "Purées",
    "Ｊuices",
    "🧃",
    "",
    "nan",
    None,
    "x" * 4000,
]
FAT_CONTENTS = [
    "Low Fat",
    "low fat",
    "LF",
    "Regular",
    "reg",
    "lf",
    "Regular ",
    "",
    None,
]

# Raw values substituted for the weight or year field in generated CSV lines.
EDGE_CASE_CSV_NUMBERS = [
    "NA",
    "na",
    '"#N/A N/A"',
    " 12 ",
    '" 7 "',
    "+1990",
    "1e3",
    ".5",
    "5.",
    "1d",
    "0x10",
]
EDGE_CASE_CSV_NUMBERS += [
    "Infinity",
    " ",
    "9.4 kg",
    '"12,5"',
    "-",
    "1e",
    '""',
    "-1.#QNAN",
    "\t3",
    "٣",
]
EDGE_CASE_CSV_LINES = ["", " ", ",", "only", "," * 11, "," * 12]
EDGE_CASE_CSV_LINES += ['"never closed', 'a,"cut ""off', '"a""', '"a"b', 'a"b', ' "a']


def make_edge_case_tables(n_train: int = 600) -> dict[str, list[dict]]:
    """Generate the rows of all input tables, keyed by table name."""
    rng = random.Random(7)
    train_rows = [
        {"row_id": 3 * i - 20 + (i % 7 == 0) * 2**40, **_make_record(rng)}
        for i in range(n_train)
    ]
    score_rows = [
        {"row_id": i, **_make_record(rng, n_items=130)} for i in range(n_train // 2)
    ]
    blend_rows = [
        {"row_id": 2**33 - 5 * i, "is_train": i % 3 > 0, **_make_record(rng)}
        for i in range(120)
    ]
    return {
        "train_rows": train_rows + _make_special_outlet_rows(),
        "score_rows": score_rows,
        "train_updates": _make_updates(rng, [row["row_id"] for row in train_rows]),
        "train_csv_lines": _make_csv_lines(rng, LABELLED_SCHEMA.names),
        "score_csv_lines": _make_csv_lines(rng, UNLABELLED_SCHEMA.names[::-1]),
        "blend_rows": blend_rows,
        "fold_predictions": _make_prediction_log(rng, blend_rows),
    }


def _make_record(rng: random.Random, n_items: int = 90) -> dict:
    def maybe_replace(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else value

    item = maybe_replace(
        f"{rng.choice(['PN', 'NC', 'BV'])}{rng.randrange(n_items // 3):02d}",
        EDGE_CASE_ITEMS,
    )
    outlet = maybe_replace(f"ST{rng.randrange(n_items // 10):02d}", EDGE_CASE_OUTLETS)
    price = round(rng.uniform(5, 290), rng.choice([0, 2]))
    if rng.random() < 0.4:
        item, outlet, price = "PN00", "ST00", 99.5
    outlet_type = maybe_replace(
        rng.choice(OUTLET_TYPES), OUTLET_TYPES + EDGE_CASE_OUTLET_TYPES
    )
    sales = (
        price
        * (2 if outlet_type == "Grocery Store" else 20)
        * rng.lognormvariate(0, 0.3)
    )
    return {
        "item_identifier": item,
        "item_weight": (
            None
            if item == "BV01"
            else maybe_replace(round(rng.uniform(3, 24), 1), [None, NAN, 0.0])
        ),
        "item_fat_content": rng.choice(FAT_CONTENTS),
        "item_visibility": (
            0.0
            if item == "BV02"
            else maybe_replace(rng.random() / 4, [None, NAN, 0.0, -0.0])
        ),
        "item_type": rng.choice(ITEM_TYPES),
        "item_mrp": maybe_replace(
            price, [None, NAN, 0.0, -0.0, -1.0, -0.5, 50.0, 300.0, 300.01, 2500.0]
        ),
        "outlet_identifier": outlet,
        "outlet_establishment_year": rng.choice([1978, 1999, 2003, 2004, 2014, None]),
        "outlet_size": rng.choice(
            ["Compact", "Standard", "Large", "large", "", None, None]
        ),
        "outlet_location_type": rng.choice(["Suburb", "SUBURB", "Countryside", None]),
        "outlet_type": outlet_type,
        "item_outlet_sales": (
            0.1
            if item == "BV03"
            else maybe_replace(sales, [None, NAN, 0.0, -1.0, -0.5, -80.0, sales])
        ),
    }


def _make_special_outlet_rows() -> list[dict]:
    """Generate rows for one outlet type with a tie for the most common size, and one with no size or sales."""
    tied_rows = [
        {"outlet_type": "Kiosk", "outlet_size": size}
        for size in ("compact", "Large", "compact", "Large", None)
    ]
    sparse_rows = [
        {"outlet_type": "Depot", "outlet_identifier": "ST99", "item_identifier": "ZZ99"}
    ]
    return [
        {"row_id": -1000 - i, **row} for i, row in enumerate(tied_rows + sparse_rows)
    ]


def _make_updates(rng: random.Random, row_ids: list[int]) -> list[dict]:
    target_ids = [*row_ids[:40], *[row_ids[50]] * 25, *range(10**6, 10**6 + 10), -1005]
    timestamps = [None, *(datetime(2014, 1, day, tzinfo=UTC) for day in (3, 9, 27))]
    updates = [
        {
            "update_id": i,
            "row_id": rng.choice(target_ids),
            "reported_at": rng.choice(timestamps),
            **_make_record(rng, 150),
        }
        for i in range(300)
    ]
    return rng.sample(updates + updates[::9], len(updates) + len(updates[::9]))


def _make_csv_lines(rng: random.Random, columns: list[str]) -> list[dict]:
    def make_line() -> str:
        record, buffer = _make_record(rng), io.StringIO()
        if rng.random() < 0.3:
            record[rng.choice(["item_weight", "outlet_establishment_year"])] = "?"
        csv.writer(buffer, lineterminator="").writerow(record[name] for name in columns)
        return buffer.getvalue().replace("?", rng.choice(EDGE_CASE_CSV_NUMBERS))

    header = ",".join(name.title() for name in columns)
    body = [make_line() for _ in range(250)]
    files = {
        "b.csv": [header, *body, header, *body[:5]],
        "a.csv": [header, *EDGE_CASE_CSV_LINES],
        "empty.csv": [header],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines)
    ]


def _make_prediction_log(rng: random.Random, rows: list[dict]) -> list[dict]:
    entries = []
    for row in [*rows, {"row_id": 1, "is_train": True, "item_outlet_sales": None}]:
        sales = row["item_outlet_sales"]
        baseline = (math.log1p(sales) if sales and sales > 0 else 0.0) + rng.gauss(
            0, 0.4
        )
        for i, model in enumerate(
            ["boost_a", "boost_b", "boost_c", "forest", "neural", "Boost_A"]
        ):
            for seed in [] if rng.random() < 0.04 else [42, 123, 999, *[7] * (i == 3)]:
                folds = (
                    [rng.randrange(5) for _ in range(rng.choice([0, 1, 1, 1, 2]))]
                    if row["is_train"]
                    else range(5)
                )
                for fold in set(folds):
                    value = (
                        rng.choice([None, NAN])
                        if rng.random() < 0.05
                        else baseline + rng.gauss(0, 0.1 * i + 0.1)
                    )
                    fit_key = {"model_name": model, "random_state": seed, "fold": fold}
                    entries.append(
                        {"row_id": row["row_id"], **fit_key, "prediction": value}
                    )
    duplicates = entries[::20] + [entries[200]] * (len(entries) // 2)
    return rng.sample(entries + duplicates, len(entries) + len(duplicates))
