"""Small shop datasets for tests. All names, addresses and figures are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

# Consecutive IDs this large are equal as doubles, which exposes any cast to floating point.
_LARGE_ID_BASE = 2**62


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_shop(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every shop table as Parquet. Tables missing from `tables` are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def one_of(self, *values):
        return self.choice(values)

    def hot(self, ids: Sequence[int]) -> int:
        """Draw a skewed foreign key: the first ID a third of the time, occasionally an orphan."""
        return self.choices(
            [ids[0], self.choice(ids), -self.randrange(3)], [33, 65, 2]
        )[0]

    def money(self, *amounts: str) -> Decimal:
        return Decimal(self.choice(amounts))

    def with_nulls(self, row: tuple) -> tuple:
        return (row[0], *(None if self.random() < 0.04 else value for value in row[1:]))

    def moment(self) -> datetime:
        """Draw a timestamp, usually on the hour but sometimes at a period boundary or DST change."""
        edge_cases = [datetime(2024, month, 1) for month in (1, 4, 7, 10, 12)]
        edge_cases += [datetime(2024, 3, 10, 2, 30), datetime(2024, 11, 3, 1, 30)]
        if self.random() < 0.1:
            return self.choice(edge_cases) - timedelta(microseconds=self.randrange(2))
        timestamp = datetime(2022, 11, 1) + timedelta(hours=self.randrange(24 * 790))
        return (
            self.moment()
            if (timestamp.year, timestamp.month) == (2023, 4)
            else timestamp
        )


def generate_edge_case_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, skew, orphans, large IDs and adversarial text."""
    rng = _RandomDataGenerator(seed)
    customer_ids = [_LARGE_ID_BASE + i for i in range(150)]
    product_ids = [_LARGE_ID_BASE + 1_000 + i for i in range(100)]
    orders = [
        rng.with_nulls(
            (
                _LARGE_ID_BASE + i,
                rng.hot(customer_ids),
                rng.moment(),
                rng.one_of("card", "Card", ""),
                rng.moment(),
            )
        )
        for i in range(1_200)
    ]
    return {
        "customers": [
            _generate_customer(rng, customer_id) for customer_id in customer_ids
        ],
        "products": [_generate_product(rng, product_id) for product_id in product_ids],
        "shop_orders": orders,
        "order_items": _generate_order_items(
            rng, [order[0] for order in orders], product_ids
        ),
        "reviews": [
            _generate_review(rng, i, customer_ids, product_ids) for i in range(700)
        ],
        "web_sessions": _generate_sessions(rng, orders),
        "legacy_customers": _generate_legacy_customers(rng),
        "supplier_catalog": [
            _generate_catalog_listing(rng, i, product_ids) for i in range(260)
        ],
        "catalog_drops": _generate_catalog_drops(rng, product_ids),
    }


def _generate_customer(rng: _RandomDataGenerator, customer_id: int) -> tuple:
    email = rng.one_of("p{}@shop.example", " P{}@Shop.example\xa0", "").format(
        rng.randrange(90)
    )
    city = rng.one_of(*["Oakwick"] * 4, *["oakwick "] * 3, "", "  ", "\t", "Unknown")
    country = rng.one_of("Aland", "Aland / Isles", "Élan", "Unknown", "")
    name = rng.one_of("Ana", 'Bo, "Jr"')
    gender = rng.one_of("F", "M", "")
    age = rng.one_of(0, 31, 58, 999)
    return rng.with_nulls(
        (customer_id, name, email, city, country, rng.moment().date(), age, gender)
    )


def _generate_product(rng: _RandomDataGenerator, product_id: int) -> tuple:
    name = rng.one_of("Kite", 'Pot, 12"', "Back\\slash\nlamp")
    category = rng.one_of(
        "Toys", "toys", "Café, Bar", "Unknown", "", "\U0001f9f8", "\uff34oys"
    )
    price = rng.money(*["9.99", "10.00", "12.01", "15.50"] * 4, "0.00", "9999999999.99")
    cost = rng.money("0.00", "4.00", "11.25")
    return rng.with_nulls((product_id, name, category, "Misc", price, cost))


def _generate_order_items(
    rng: _RandomDataGenerator, order_ids: list[int], product_ids: list[int]
) -> list[tuple]:
    lines = [
        rng.with_nulls(
            (
                None,
                rng.hot(order_ids),
                rng.hot(rng.one_of(product_ids, product_ids[:8])),
                rng.one_of(*[1] * 12, 2, 2, 3, 0, -1, -2, 5_000),
                rng.money("10.00", "10.00", "0.05", "19.99", "0.00"),
                rng.money("0.00", "0.00", "0.10", "0.50", "1.00"),
            )
        )[1:]
        for _ in range(4_000)
    ]
    lines += rng.choices(lines, k=200)
    rng.shuffle(lines)
    return [(_LARGE_ID_BASE + i, *line) for i, line in enumerate(lines)]


def _generate_review(
    rng: _RandomDataGenerator,
    index: int,
    customer_ids: list[int],
    product_ids: list[int],
) -> tuple:
    texts = [
        "",
        " ",
        "n/a",
        '"',
        '""',
        "a,b",
        "c:\\",
        'say \\"hi\\"',
        "one\r\ntwo\rthree\n",
        "#1",
    ]
    text = rng.one_of(*texts, "\U0001f600" * 5_000)
    rating = rng.one_of(1, 2, 3, 4, 4, 5, 5, 5, 0, -1, 6)
    row = (
        _LARGE_ID_BASE + index,
        rng.hot(product_ids[:20]),
        rng.hot(customer_ids),
        rating,
        text,
        rng.moment(),
    )
    return rng.with_nulls(row)


def _generate_sessions(rng: _RandomDataGenerator, orders: list[tuple]) -> list[tuple]:
    """Generate sessions on, or one microsecond off, the order-matching window boundaries."""
    sessions = []
    for i, (_, customer_id, order_date, *_) in enumerate(rng.choices(orders, k=1_500)):
        offset = timedelta(
            hours=rng.one_of(0, 1, 24, 168), microseconds=rng.one_of(-1, 0, 0, 1)
        )
        start = (order_date or rng.moment()) - offset
        device = rng.one_of("mobile", "desktop", "tv", "Mobile", "")
        minutes = rng.money("0.00", "0.01", "12.50")
        pages = rng.one_of(1, 2, 9_000)
        sessions.append(
            rng.with_nulls(
                (_LARGE_ID_BASE + i, customer_id, start, device, minutes, pages)
            )
        )
    return sessions + rng.choices(sessions, k=60)


def _generate_legacy_customers(rng: _RandomDataGenerator) -> list[tuple]:
    names = ["{}o'NEIL-smith", "\u2003{}ÉVA  ли ", "{}x2y", "{}éva  ЛИ"] * 4
    names += [" Test Account", "TEST", " n/a", "n/a", "  ", " nan "]
    emails = ["p{}@shop.example"] * 8
    emails += ["P{}@shop.example\t", " ", " nan", "NULL", "TEST@test.example"]
    dates = [
        "2021-3-4",
        "04-MAR-2021",
        "march 4, 2021",
        "\xa003/04/2021",
        "2020-02-29",
        "12/31/2019",
    ]
    dates += [
        "2021-02-29",
        "13/04/2021",
        "Mar 4, 2021",
        "2021-03-04 10:00",
        "21-3-4",
        " ",
        "None",
    ]
    cities = ["Oakwick", " OAKWICK", "Elm Quay", "Elm  Quay", "Ashby", " ", "NaN"]
    rows = [
        rng.with_nulls(
            (
                None,
                rng.choice(names).format(chr(ord("a") + rng.randrange(26))),
                rng.choice(emails).format(rng.randrange(200)),
                rng.choice(dates),
                rng.choice(cities),
                rng.one_of("trade", " VIP ", "NA"),
            )
        )[1:]
        for _ in range(300)
    ]
    rows += rng.choices(rows, k=30) + [(None,) * 5, ("", "NA", "nan", None, "null")]
    return [(_LARGE_ID_BASE + i, *row) for i, row in enumerate(rows)]


def _generate_catalog_listing(
    rng: _RandomDataGenerator, row_id: int, product_ids: list[int]
) -> tuple:
    price = rng.one_of(10.123456, 8.0, float("nan"))
    cost = rng.money("3.10", "7.00")
    stock = rng.one_of(-3, 0, 20, 4_000, 90_000)
    return rng.with_nulls(
        (row_id, rng.hot(product_ids), " Kite\t", "toys", price, cost, stock)
    )


def _generate_catalog_drops(
    rng: _RandomDataGenerator, product_ids: list[int]
) -> list[tuple]:
    def generate_csv_line() -> str:
        sku_template = rng.one_of(*["{}"] * 9, " {} ", "+{}.0", "{}.5", "{}000", "n/a")
        values = [
            sku_template.format(rng.hot(product_ids[:12])),
            rng.one_of("Kite", ' Pot, 12" ', "", "c:\\", "#1", '"'),
            rng.one_of("Toys", "NULL", " nan"),
            rng.one_of(
                *["9.5"] * 9,
                " -.5 ",
                "7.",
                "NaN",
                "1e3",
                "12,50",
                "Infinity",
                "9" * 400,
            ),
            rng.one_of(
                *["1.005"] * 6, "-1.005", "2.0049999", "", " ", "9999999999.995"
            ),
            rng.one_of("0", "7", "270.0", "-2", "900000", "900000", "null", "10+"),
            "extra",
        ]
        buffer = io.StringIO()
        quoting = rng.one_of(csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        fields = values[: rng.one_of(*[6] * 12, 1, 5, 7)]
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return rng.one_of(*[buffer.getvalue()] * 20, "", "  ", '5,"Open,Toys,1,1,1')

    rows = []
    for month in (3, 1, 4, 2):
        for depot in "ab":
            header = "SKU,item_name,dept,list_price_usd,supplier_cost,in_stock_units"
            for line_number, text in enumerate(
                [header, *(generate_csv_line() for _ in range(50))], start=1
            ):
                rows.append(
                    (
                        _LARGE_ID_BASE + len(rows),
                        f"{depot}{month}.csv",
                        date(2024, month, 28),
                        line_number,
                        text,
                    )
                )
    return rows
