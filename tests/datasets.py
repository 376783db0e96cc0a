"""Small input tables for tests. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pricetide import INDEX_PERIOD
from pricetide.sources.tables import TABLE_COLUMNS

START, END = INDEX_PERIOD.start, INDEX_PERIOD.end
ARRIVAL_TIME = datetime(2026, 3, 1, 23, 30, tzinfo=UTC)
PRICE_HEADER = ["product_id", "category_id", "name", "price", "change_date"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,3)": pa.decimal128(12, 3),
    "decimal(8,4)": pa.decimal128(8, 4),
}


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_COLUMNS[table].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``folder``. Tables not given in ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLE_COLUMNS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(TABLE_COLUMNS[table])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


# A ragged hierarchy with null, zero and negative weights, an unknown parent and two cycles.
CATEGORIES = [
    (category_id, name, None if weight is None else Decimal(weight), level, parent)
    for category_id, name, weight, level, parent in [
        (11000000, "食品", "0.6", 1, -1),
        (12000000, "衣着", "0.4", 1, None),
        (11010000, "水果", "0.5", 2, 11000000),
        (11020000, "无子类" * 20, "0.0713", 2, 11000000),
        (12010000, "上衣", None, 2, 12000000),
        (11010100, "苹果", "0.3127", 3, 11010000),
        (11010200, "梨", "0.2891", 3, 11010000),
        (11010300, "桃", None, 3, 11010000),
        (11010400, "杏", "0", 3, 11010000),
        (11010500, "无商品", "0.0019", 3, 11010000),
        (12010100, "衬衫", "0.2203", 3, 12010000),
        (12010200, "负权重", "-0.0101", 3, 12010000),
        (12010101, "长袖", "0.1", 4, 12010100),
        (13010100, "孤儿", "0.0907", 3, 13010000),
        (14010100, "环下", "0.0911", 3, 14010000),
        (14010000, "环甲", "0.1", 2, 14000000),
        (14000000, "环乙", "0.1", 1, 14010000),
        (15000000, "自环", "0.1", 7, 15000000),
    ]
]
_PRODUCT_CATEGORY_IDS = [c[0] for c in CATEGORIES if c[3] == 3 and c[1] != "无商品"] * 3
_PRODUCT_CATEGORY_IDS += [11020000, 12010101, 11000000, 99999999]
_NAMES = [
    "苹果 500g",
    ' 梨, "特级" ',
    "衬衫\\",
    "两行\r\n名称",
    "长" * 51,
    "NA",
    "",
    None,
]
_PRICE_TEXTS = [
    *[
        "10",
        "12",
        "12.00",
        "8",
        "9.6",
        "20",
        "20.01",
        "5",
        "4.99",
        " 35.90 ",
        "+7.5",
        "1.005",
    ]
    * 4,
    *[
        "0.001",
        "0",
        "-3",
        "1.",
        ".5",
        "1e3",
        "1,299.00",
        "￥5",
        "１２",
        "\t5",
        "5\n",
        "NaN",
        " NA",
    ],
    *["99999999999", "9999999999.995", "12.000000000000000001", "", None],
]
_BAD_IDS = ["6.00E+11", " 7", "1" * 19, "N/A", None]
_BAD_DAYS = [
    *[
        "2026-02-30",
        "2026-13-01",
        "20260230",
        "0000-01-01",
        "2026-3/4",
        "2026-03-04 24:00",
    ],
    *["2026-03-04 9", "2026-03-04T09:00", "20260304 9:05", "2026-03-04 9:60", "26-3-4"],
    *["2026-003-04", "２０２６-03-04", "2026-03-04\n", "昨天", "NULL", "", None],
]


def _generate_days(rng: Random) -> list[date]:
    """Generate dates clustered around the period boundaries and New Year, plus sparse random dates."""
    anchors = [
        START + timedelta(3),
        date(2026, 1, 4),
        date(2027, 12, 30),
        END - timedelta(3),
    ]
    dense = [
        anchor + timedelta(offset)
        for anchor in anchors
        for offset in range(-6, 7)
        if offset != 2
    ]
    return dense + [START + timedelta(rng.randrange(1095)) for _ in range(25)]


def _generate_products(rng: Random) -> list[tuple]:
    rows = []
    for product_id in range(1, 61):
        name = rng.choice(
            [
                "甲牌 红富士苹果礼盒装",
                "ＡＣＭＥ Pure Cotton Shirt",
                "acme pure cotton shirt",
            ]
        )
        name = rng.choice(
            [name, name + rng.choice("12😀"), f" {name}\u3000XL", "ab", None]
        )
        replaced_id = rng.choice(
            [None, None, None, product_id, product_id - 1, rng.randrange(70)]
        )
        rows.append(
            (product_id, rng.choice([*_PRODUCT_CATEGORY_IDS, None]), name, replaced_id)
        )
    rows += rng.choices(rows, k=15)
    return rows + [
        (row[0], rng.choice(_PRODUCT_CATEGORY_IDS), None, None)
        for row in rng.sample(rows, 10)
    ]


def _generate_prices(rng: Random, days: list[date]) -> list[tuple]:
    quotes = []
    for product_id in range(3, 66):
        regular_price = Decimal(rng.choice([10, 20, 37, 150]))
        sparse_days = [days[0] + timedelta(100 + offset) for offset in (0, 30, 61, 93)]
        for day in (
            rng.choices([*days, *[START, END] * 3], k=rng.choice([1, 4, 25, 60]))
            + sparse_days
        ):
            factor = rng.choice(
                [*["1"] * 12, "0.95", "0.9", "1.07", "0.5", "2", "3", "10", "0.1"]
            )
            price = (regular_price * Decimal(factor)).quantize(Decimal("0.01"))
            price = rng.choices([price, None, Decimal(0), -price], [90, 5, 1, 4])[0]
            category_id = rng.choice([11010100] * 20 + _PRODUCT_CATEGORY_IDS[-6:])
            volume = rng.choice([1, 2, 7, 40, 2**31 - 1, 0, -1, None])
            quotes.append(
                (day, product_id, category_id, rng.choice(_NAMES), price, volume)
            )
    quotes.append((START + timedelta(10), 5, 11010100, None, None, 1))
    quotes.append((START + timedelta(11), 999, 11010100, None, Decimal(1), 1))
    rng.shuffle(quotes)
    rows = [(row_id - 100, *quote) for row_id, quote in enumerate(quotes)]
    return rng.sample(rows, len(rows))


def _generate_raw_line(rng: Random, days: list[date]) -> list[str | None]:
    day = rng.choice(
        [
            *days,
            *[START] * 20,
            *[ARRIVAL_TIME.date() + timedelta(n) for n in range(-4, 5)],
        ]
    )
    padded_date = f" {day.year}/{day.month}/{day.day} 9:5 "
    date_strings = [f"{day}", f"{day:%Y%m%d}", f"{day} 23:59:59", padded_date]
    product_id = rng.randrange(1, 30)
    return [
        rng.choice([str(product_id)] * 20 + [f"00{product_id}", *_BAD_IDS]),
        rng.choice(["11010100"] * 20 + ["011010200", "x", "", "NULL"]),
        rng.choice(_NAMES),
        rng.choice(_PRICE_TEXTS),
        rng.choice(date_strings) if rng.random() < 0.85 else rng.choice(_BAD_DAYS),
    ]


def _generate_price_drops(rng: Random, days: list[date]) -> list[tuple]:
    files = [
        "north_20260301.csv",
        "south_east_20260302.csv",
        "plain.csv",
        "_20260303.csv",
    ]
    rows = []
    for drop_id in range(-5, 900):
        file_metadata = rng.choice(files), ARRIVAL_TIME + timedelta(
            hours=rng.randrange(48)
        )
        rows.append((drop_id, *file_metadata, *_generate_raw_line(rng, days)))
    for drop_id, day in enumerate(
        ["0001-01-01", "1582-10-10", "9999-12-31"], start=2**62
    ):
        rows.append((drop_id, files[0], ARRIVAL_TIME, "3", "11010100", None, "5", day))
    rows += rng.choices(rows, k=200)
    return rng.sample(rows, len(rows))


def encode_gbk_csv(rows: list[list], line_end: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode("gbk")


def _generate_source_files(rng: Random, days: list[date]) -> list[tuple]:
    def make_price_csv(header: list[str], line_end: str = "\r\n") -> bytes:
        lines = [
            dict(zip(PRICE_HEADER, _generate_raw_line(rng, days), strict=True))
            for _ in range(120)
        ]
        rows = [[line.get(name, "复核, 无误") for name in header] for line in lines]
        return encode_gbk_csv([header, *rows], line_end)

    header = ",".join(PRICE_HEADER)
    base_csv = make_price_csv(PRICE_HEADER)
    categories = [
        [c[4] and f"{c[4]}.0", c[1], f"0{c[0]}", c[2], c[3]] for c in CATEGORIES
    ]
    categories += [["x", "NA", "", "1e9", "2.5"], ["1"], [], categories[5]]
    category_ids = [*_PRODUCT_CATEGORY_IDS, "NA"]
    products = [
        [f"{n:03d}", rng.choice(category_ids), rng.choice(_NAMES)] for n in range(70)
    ]
    malformed_products = [["", "", ""], ["7"], ["x", "1", "y"]]
    redelivered_rows = [PRICE_HEADER[:3], *products[50:], [88, 1, "新"]]
    category_header = ["parent", "name", "category_id", "weight", "hierarchy"]
    files = {
        "categories.csv": encode_gbk_csv([category_header, *categories]),
        "products/a.csv": encode_gbk_csv(
            [PRICE_HEADER[:3], *products, *malformed_products]
        ),
        "products/B.csv": encode_gbk_csv([row[::-1] for row in redelivered_rows]),
        "products/broken.csv": encode_gbk_csv([PRICE_HEADER[:3], [1, 1, "x"]])
        + b"\xff\xff",
        "products/narrow.csv": encode_gbk_csv([PRICE_HEADER[:2], [2, 2]]),
        "daily_price/a.csv": base_csv,
        "daily_price/resent.csv": base_csv,
        "daily_price/Z.csv": make_price_csv(["remark", *PRICE_HEADER[::-1]], "\n"),
        "daily_price/_hidden 100%25: [价格]*.csv": make_price_csv(PRICE_HEADER),
        "daily_price/.csv": make_price_csv(PRICE_HEADER),
        "daily_price/ragged.csv": (
            f'{header}\n\n1,2\n1,2,12" 乗亅⊕,3,20260101,extra\r\n\r\n'
            '1,2,"a"b,4,20260102\n1,2,x,5,20260103'
        ).encode("gbk"),
        "daily_price/empty.csv": b"",
        "daily_price/header_only.csv": header.encode(),
        "daily_price/no_date.csv": make_price_csv(PRICE_HEADER[:4]),
        "daily_price/cut_off.csv": base_csv + b"\xb9",
        "daily_price/user_defined.csv": base_csv + b"\xaa\xa1",
        "daily_price/upper.CSV": base_csv,
        "daily_price/a.csv.gz": b"\xff",
        "daily_price/day=1/old.csv": base_csv,
        "../outside//%../.": base_csv,
    }
    return [
        (path, ARRIVAL_TIME + timedelta(rng.randrange(9)), data)
        for path, data in files.items()
    ]


def _generate_taxonomy_docs(rng: Random) -> list[tuple]:
    codes = [
        "11000000",
        "12000000",
        "11010000",
        "1201000000",
        "11010100",
        "11010200",
        "12010100",
    ]
    codes += ["11010101", "11010102", "1101010101"]
    codes += ["110102011", "120101010199", "１１０１０１００", "1234567"]
    names = [
        "大米(3)",
        "面粉(２)(5) 特",
        " (12)鲜 果",
        "茶（2）",
        '糖,"白"',
        "奶😀€⊕(1)",
        "(4)",
        "a\rb(1)",
    ]

    def make_document() -> str:
        lines = ["目录", "续表  11010100", ""]
        for _ in range(40):
            fields = [
                rng.choice(names),
                rng.choice(["千克", "千\u3000克"]),
                rng.choice(codes),
            ]
            fields = rng.choice([fields] * 6 + [fields[::2], fields[::-1], fields[2:]])
            indent = rng.choice(["", "\u3000"])
            sep = rng.choice(["  ", "\u3000\u3000", "\t ", " "])
            lines.append(indent + sep.join(fields))
        return rng.choice(["\n", "\r\n"]).join(rng.sample(lines, len(lines)))

    doc_ids = [-70_000, 1, 2, 3, 4, 5, 70_000, 2**40]
    texts = [
        make_document(),
        make_document(),
        None,
        make_document(),
        "",
        make_document(),
        make_document(),
        "无代码",
    ]
    scheme_ids = [2 if doc_id == 5 else 1 for doc_id in doc_ids]
    return list(zip(doc_ids, scheme_ids, texts, strict=True))


def _generate_saved_links(rng: Random) -> list[tuple]:
    def make_links_csv(values: list[str], line_end: str) -> str:
        days = (START + timedelta(rng.randrange(420)) for _ in range(300))
        lines = [f"{day},{rng.choice(values)}" for day in days]
        lines += ["", "date,cpi", "2025-06"]
        lines += ["2025-6-1,1.5", "2025-02-30,1.5", " 2025-07-01 , 1.1 ,x"]
        return line_end.join(["2025-05-01,9", *rng.sample(lines, len(lines))])

    base_values = [
        "1.0001",
        "0.9987",
        "1.02",
        "1",
        "9.9e-1",
        "",
        "NaN",
        "inf",
        "1e999",
        "1d",
    ]
    with_zeros = base_values * 20 + ["0", "-1"]
    return [
        (1, make_links_csv(base_values, "\n")),
        (2, make_links_csv(with_zeros, "\r\n")),
        (3, ",0\n"),
        (4, ""),
    ]


def _generate_category_weights(rng: Random) -> list[tuple]:
    days = [date(2024, 1, 1), *(date(year, 1, 1) for year in range(2025, 2030))]
    days += [START, START + timedelta(1), date(2026, 1, 2), END]
    weights = [*map(Decimal, ["0.1", "0.25", "0.3333", "0", "-1"]), None]
    rows = [
        (rng.choice(_PRODUCT_CATEGORY_IDS), rng.choice(days), rng.choice(weights))
        for _ in range(90)
    ]
    return [(entry_id, *row) for entry_id, row in enumerate(rows, start=-3)]


def _generate_product_packs(rng: Random) -> list[tuple]:
    sizes = [*map(Decimal, ["0.5", "0.45", "500", "12", "0", "-1"]), None]
    units = ["g", "kg", " KG ", "ml", "L", "piece", "\tg", "\u212ag", "箱", "", None]
    return [
        (n, rng.randrange(68), rng.choice(sizes), rng.choice(units)) for n in range(250)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, covering nulls, duplicates, cycles and boundary values."""
    rng = Random(seed)
    days = _generate_days(rng)
    return {
        "categories": CATEGORIES,
        "products": _generate_products(rng),
        "prices": _generate_prices(rng, days),
        "price_drops": _generate_price_drops(rng, days),
        "source_files": _generate_source_files(rng, days),
        "taxonomy_docs": _generate_taxonomy_docs(rng),
        "saved_links": _generate_saved_links(rng),
        "category_weights": _generate_category_weights(rng),
        "product_packs": _generate_product_packs(rng),
    }
