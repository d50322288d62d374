"""End-to-end tests of the nightly pipeline, using synthetic CSV files in the source system's export format."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from smeltery.environment import BRONZE_LINES, FACT_TABLE, GOLD_TABLE, Environment
from smeltery.operators.maintenance import compact, expire_versions
from smeltery.plans.gold.daily_revenue import refresh_gold
from smeltery.plans.nightly import run_nightly
from smeltery.plans.silver.refresh import refresh_silver
from tests.comparison import tuples
from tests.stops import stopped_at_commit

PRODUCT_HEADER = "product_id,colour,category_code,brand_code,weight_grams,length_cm,width_cm,height_cm,rating_count"
EXPORTS = {
    "brands": [
        "brand_code,brand_name,category_code",
        "VOLT@, Volt ,ELEC",
        "INK,Ink,BOOKS",
    ],
    "categories": [
        "category_code,category_name",
        "elec,Electronics",
        "bks,Books",
        "bks,Books",
    ],
    "dates": [
        "date,year,day_name,quarter,week_of_year",
        "03-11-2025,2025,monday,4,-45",
        "03-11-2025,2025,Friday,1,-45",
        "04-11-2025,2025,Tuesday,4,-45",
    ],
    "products": [
        PRODUCT_HEADER,
        'P1,red,ELEC,volt,305g,"22,2",1,1,4',
        "P2,blue,bks,INK,n/a,1,1,1,-",
    ],
    "customers": ["customer_id,phone", "C1,555-0100", "C1,555-0100"],
}
LINE_HEADER = "dt,coupon,customer_id,order_id,item_seq,product_id,quantity,unit_price,discount_pct,tax_amount,channel"
FIRST_DAY = [
    "2025-11-03,,C1,1,1,P1,2,$10,10%,1,web",
    "2025-11-03,,C1,1,2,P1,1,5,0%,0,web",
    "2025-11-03,SAVE,C1,2,1,P2,1,7,0%,0,app",
    "2025-11-03,,C1,3,1,P2,Two,7,0%,0,app",
    "2025-11-02,,C1,4,1,P3,1,3,0%,0,app",
]
SUNDAY, MONDAY, TUESDAY = (date(2025, 11, day) for day in (2, 3, 4))
FIRST_GOLD = [
    (SUNDAY, None, None, None, None, None, 3, 1, 1),
    (MONDAY, "MONDAY", 4, 2025, "Books", "Ink", 7, 1, 1),
    (MONDAY, "MONDAY", 4, 2025, "Electronics", "Volt", 24, 2, 1),
]


def write_landing_file(
    env: Environment, source: str, lines: list[str], filename: str = "export.csv"
) -> None:
    Path(env.landing(source)).mkdir(parents=True, exist_ok=True)
    Path(env.landing(source), filename).write_text("\n".join(lines))


@pytest.fixture
def shop(env) -> Environment:
    for source, lines in EXPORTS.items():
        write_landing_file(env, source, lines)
    write_landing_file(
        env, "order_items", [LINE_HEADER, *FIRST_DAY], "lines_2025-11-03.csv"
    )
    return env


def test_first_run_populates_all_layers_and_reruns_are_idempotent(shop, caplog):
    assert tuples(run_nightly(shop)) == FIRST_GOLD
    assert "dropped 1 of 5 order lines" in caplog.text
    assert "3 calendar rows have a week outside 1 to 53" in caplog.text
    products_df = shop.table("silver_products").read()
    assert tuples(products_df, "colour", "weight_grams", "length_cm") == [
        ("blue", None, 1.0),
        ("red", 305.0, 22.2),
    ]
    assert shop.table("silver_customers").read().count() == 2

    compact(shop.table(BRONZE_LINES))
    assert tuples(run_nightly(shop)) == FIRST_GOLD
    assert shop.table(FACT_TABLE).latest().counts["updated"] == 0
    assert refresh_silver(shop, full=True)[-1] == (FACT_TABLE, 5, 4, 1)


def test_run_recovers_from_a_failure_in_each_task(spark, shop):
    failures = [
        (BRONZE_LINES, "after"),
        ("silver_products", "before"),
        (FACT_TABLE, "after"),
        (GOLD_TABLE, "before"),
    ]
    for table_name, when in failures:
        restarted_env = Environment(spark, shop.root)
        with stopped_at_commit(restarted_env.table(table_name), when):
            run_nightly(restarted_env)
        assert not shop.table(GOLD_TABLE).latest().exists
    assert tuples(run_nightly(shop)) == FIRST_GOLD
    assert shop.table(BRONZE_LINES).read().count() == len(FIRST_DAY)


def test_order_date_correction_rewrites_only_affected_dates(shop):
    gold = shop.table(GOLD_TABLE)
    run_nightly(shop, changed_dates_only=True)
    previous_version = gold.latest()
    write_landing_file(
        shop,
        "order_items",
        [LINE_HEADER, "2025-11-04,,C1,2,1,P2,1,6,0%,0,app"],
        "lines_2025-11-04.csv",
    )
    expected = [
        FIRST_GOLD[0],
        FIRST_GOLD[2],
        (TUESDAY, "TUESDAY", 4, 2025, "Books", "Ink", 6, 1, 1),
    ]
    assert tuples(run_nightly(shop, changed_dates_only=True)) == expected
    assert tuples(
        gold.read_unshared(gold.latest(), previous_version), "order_date"
    ) == [(MONDAY,), (TUESDAY,)]

    gold.restore(previous_version.number)
    assert tuples(refresh_gold(shop, changed_dates_only=True)) == expected
    shop.table(FACT_TABLE).restore(0)
    assert tuples(refresh_gold(shop, changed_dates_only=True)) == FIRST_GOLD


@pytest.mark.parametrize("old_products_expired", [False, True])
def test_dimension_updates_restate_previously_loaded_lines(shop, old_products_expired):
    run_nightly(shop)
    if old_products_expired:
        shop.table("silver_products").restore(0)
        expire_versions(shop.table("silver_products"), retention=timedelta(0))
    write_landing_file(
        shop,
        "products",
        [PRODUCT_HEADER, "P1,red,bks,volt,,,,,", "P3,red,elec,ink,,,,,"],
    )
    write_landing_file(
        shop, "dates", [*EXPORTS["dates"], "02-11-2025,2025,Sunday,4,44"]
    )
    assert tuples(run_nightly(shop, changed_dates_only=True)) == [
        (SUNDAY, "SUNDAY", 4, 2025, "Electronics", "Ink", 3, 1, 1),
        (MONDAY, "MONDAY", 4, 2025, None, None, 7, 1, 1),
        (MONDAY, "MONDAY", 4, 2025, "Books", "Volt", 24, 2, 1),
    ]
