"""Generate a synthetic shop dataset with every data quality issue the source system allows.

Null, malformed and boundary values are far more frequent than in real data. The tables contain
duplicate keys, orphaned foreign keys and ties. Every key is skewed, with one hot value accounting
for a third of its table's rows.
"""

from datetime import datetime, timedelta
from random import Random

from tests import shops

# Synthetic, deliberately malformed strings.
INVALID_TIMESTAMPS = (
    None,
    "",
    "0000-00-00 00:00:00",
    "2017-02-30 10:00:00",
    "01/03/2017 10:00",
    "2017-3-1 10:00:00",
    "2017-03-01T10:00:00",
    " 2017-03-01 10:00:00",
    "2017-03-01 10:00:00\n",
    "2017-03-01 10:00:00.5",
    "2017-03-01 10:00:60",
    "2017-03-01",
    "soon",
)
COMMENTS = (
    None,
    "",
    " ",
    'said "no", twice',
    "a\\b\\",
    "one\ntwo",
    "one\r\ntwo",
    "\t🙂 ",
    '"',
)

# DST transitions in São Paulo: the first local time does not exist and the second is ambiguous.
EDGE_CASE_TIMESTAMPS = (
    "2017-10-15 00:30:00",
    "2018-02-17 23:30:00",
    "2015-12-31 23:59:59",
)
CITIES = (
    None,
    "",
    "Santos",
    "santos\u00a0",
    "\t São Paulo\r\n",
    "SÃO PAULO",
    "a,b",
    "x" * 101,
)
STATES = (None, "SP", "sp", "SP ", "rj", "BA", "RS", "df", "AM", "XX", "")
ZIPS = (None, "01310", "1310", "20040", "40010", "69900", "99999", "", "12345678901")
CATEGORIES = (
    None,
    "livros",
    "Livros",
    "jogos",
    "brinquedos",
    "moveis",
    "raros",
    "sin_categoria",
)
SOLD_STATUSES = ("delivered", "DELIVERED", "delivered", "Shipped")
STATUSES = (*SOLD_STATUSES, "CANCELED", "canceled ", "unavailable")
AMOUNTS = (
    None,
    "-0.01",
    "0",
    "0",
    "0.01",
    "0.05",
    "9.99",
    "10",
    "33.33",
    "129.9",
    "98765.43",
)
WEIGHTS = (None, -1, 0, 499, 500, 1999, 2000)
SIZES = (None, 0, 7, 30, 2_000, 2_000_000_000)
COORDINATES = (
    None,
    "",
    "1,5",
    "north",
    "1e2",
    "+3",
    "5.",
    "-999.999999995",
    "90",
    "-180.00000001",
)
ROUNDING_EDGE_CASES = ("-23.000000005", "23.000000004999", "-0.000000001")


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_key(prefix: str, cardinality: int, *nulls: None) -> str | None:
        if rng.random() < 1 / 3:
            return f"{prefix}0"
        return choice([*(f"{prefix}{i}" for i in range(cardinality)), *nulls])

    def sample_timestamp() -> datetime:
        return datetime(2017, 1, 1) + timedelta(hours=rng.randrange(24 * 700))

    def format_noisy_timestamp(timestamp: datetime) -> str | None:
        return (
            choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.2
            else str(timestamp)
        )

    def sample_order_state(order_count: int) -> dict:
        purchased_at = sample_timestamp()
        hour_offsets = {"approved": 2, "shipped": 50, "estimate": 240}
        hour_offsets["delivered"] = choice(
            [-1, 0, 100, 191, 192, 240, 245, 264, 743, 744]
        )
        return {
            "order_id": sample_key("o", order_count),
            "customer_id": sample_key("c", 70),
            "status": choice([*STATUSES, None]),
            "bought": format_noisy_timestamp(purchased_at),
            **{
                name: format_noisy_timestamp(purchased_at + timedelta(hours=offset))
                for name, offset in hour_offsets.items()
            },
        }

    def sample_coordinate(center: int) -> str | None:
        if rng.random() < 0.25:
            return choice(COORDINATES + ROUNDING_EDGE_CASES)
        return f"{center + choice([0, 0.0001, 3]) * rng.randrange(-3, 4):.9f}"

    def sample_geolocation(zip_index: int) -> dict:
        lat = sample_coordinate(-2 * zip_index)
        lng = sample_coordinate(-50)
        return shops.make_geolocation(
            ZIPS[zip_index], lat, lng, choice(CITIES), choice(STATES)
        )

    def sample_change_time() -> str:
        day = choice(
            ["2015-06-01", "2016-01-01", "2017-05-05", "2017-05-06", "2018-03-01"]
        )
        return f"{day} {rng.randrange(8):02}:00:00"

    def sample_dimension_change(change_id: int) -> dict:
        entity, cardinality = choice(
            [("customer", 75), ("seller", 14), ("product", 34)]
        )
        category = choice(CATEGORIES[:3])
        weight = choice(WEIGHTS[:3])
        attributes = {"product_category_name": category, "product_weight_g": weight}
        if entity != "product":
            city = choice(CITIES[2:4])
            state = choice(STATES[:5])
            attributes = {"zip_code_prefix": "01310", "city": city, "state": state}
        entity_id = sample_key(entity[0], cardinality)
        return shops.make_dimension_change(
            change_id,
            sample_change_time(),
            entity,
            entity_id,
            str(sample_timestamp()),
            **attributes,
        )

    def build_export(valid_row: dict, rows: list[dict]) -> list[dict]:
        """Assign random line numbers with gaps. The valid row gets line 1 so the hot key is kept."""
        line_numbers = rng.sample(range(2, 10**12), len(rows))
        return [
            row | {"line_no": line_no}
            for row, line_no in zip([*rows, valid_row], [*line_numbers, 1])
        ]

    def add_duplicates(messages: list[dict]) -> list[dict]:
        return messages + rng.sample(messages, len(messages) // 5)

    customers = [
        shops.customer(
            sample_key("c", 65, None, None),
            sample_key("u", 300),
            *map(choice, (ZIPS, CITIES, STATES)),
        )
        for _ in range(180)
    ]
    products = [
        shops.make_product(
            sample_key("p", 30),
            choice(CATEGORIES),
            choice(WEIGHTS),
            rng.choices(SIZES, k=3),
        )
        for _ in range(120)
    ]
    sellers = [
        shops.make_seller(sample_key("s", 12), *map(choice, (ZIPS, CITIES, STATES)))
        for _ in range(100)
    ]
    items = [
        shops.make_order_item(
            sample_key("o", 210),
            choice([1, 2, 3, rng.randrange(200)]),
            sample_key("p", 32, None),
            sample_key("s", 13, None),
            choice(AMOUNTS),
            choice(AMOUNTS),
            shipping_limit_date=format_noisy_timestamp(sample_timestamp()),
        )
        for _ in range(900)
    ]
    payment_types = (
        None,
        "boleto",
        "BOLETO",
        "voucher ",
        "credit_card",
        "debit_card",
        "store",
        "x" * 21,
    )
    payments = [
        shops.make_payment(
            sample_key("o", 210),
            choice(AMOUNTS),
            choice(payment_types),
            choice([None, 0, 1, 1, 6]),
            position,
        )
        for position in rng.choices([1, 2], k=500)
    ]
    reviews = [
        shops.make_review(
            sample_key("r", 900),
            sample_key("o", 210, None),
            choice([None, 0, 1, 2, 3, 4, 5, 5, 6]),
            review_comment_title=choice(COMMENTS),
            review_comment_message=choice(COMMENTS),
            review_creation_date=format_noisy_timestamp(sample_timestamp()),
            review_answer_timestamp=format_noisy_timestamp(sample_timestamp()),
        )
        for _ in range(600)
    ]
    return {
        "customers": build_export(shops.customer("c0"), customers),
        "products": build_export(shops.make_product("p0"), products),
        "sellers": build_export(shops.make_seller("s0"), sellers),
        "orders": build_export(
            shops.make_order("o0", "c0"),
            [shops.make_order(**sample_order_state(200)) for _ in range(500)],
        ),
        "order_items": build_export(shops.make_order_item("o0", 1, "p0", "s0"), items),
        "order_payments": build_export(shops.make_payment("o0"), payments),
        "order_reviews": build_export(shops.make_review("r0", "o0"), reviews),
        "geolocation": list(
            map(sample_geolocation, rng.choices([0, 1, 1, 1, 2, 3, 4, 5, 7, 8], k=400))
        ),
        "category_translation": [
            shops.make_translation("livros", "books"),
            shops.make_translation("jogos", "toys"),
            shops.make_translation("brinquedos", "toys"),
            shops.make_translation("moveis", None),
            shops.make_translation("sem_uso", "unused"),
        ],
        "order_updates": add_duplicates(
            [
                shops.update(
                    update_id,
                    sample_change_time(),
                    str(sample_timestamp()),
                    **sample_order_state(230),
                )
                for update_id in range(200)
            ]
        ),
        "dimension_changes": add_duplicates(
            [sample_dimension_change(change_id) for change_id in range(600)]
        ),
        "etl_control": [
            shops.make_etl_log_entry(2, "2017-12-01 03:00:00"),
            shops.make_etl_log_entry(
                3, "2017-11-01 03:00:00", end_time=datetime(2017, 11, 1, 2, 59, 30)
            ),
            shops.make_etl_log_entry(5, None),
            shops.make_etl_log_entry(8, "2018-06-01 03:00:00", name="full_load"),
            shops.make_etl_log_entry(
                9, "2018-07-01 03:00:00", "FAILED", error_message="made\nup"
            ),
            shops.make_etl_log_entry(12, "2018-08-01 03:00:00", "RUNNING"),
        ],
    }
