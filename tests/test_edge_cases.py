"""A tiny dirty extract with hand-worked answers.

All rows below are made up for the test; the junk values ('abc', 'junk',
missing keys, repeated keys) are deliberate.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.plans import analytics, questions as q, star
from starloom.schemas import RAW_SCHEMAS
from starloom.sources.extracts import RawExtracts


def _table(spark, kind, header, rows):
    """Text rows of one raw kind; row_no follows the listed order and
    columns the header leaves out are NULL."""
    cols = header.split(",")
    data = [(i + 1,) + tuple(v if v != "" else None for v in r.split(","))
            for i, r in enumerate(rows)]
    schema = StructType([StructField("row_no", LongType())]
                        + [StructField(c, StringType()) for c in cols])
    df = spark.createDataFrame(data, schema)
    return df.select([F.col(f.name) if f.name in df.columns
                      else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in RAW_SCHEMAS[kind].fields])


@pytest.fixture(scope="module")
def raw(spark):
    def t(kind, header, *rows):
        return _table(spark, kind, header, rows)

    return RawExtracts({
        "customers": t("customers",
                       "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state",
                       "c1,u1,01037,santos,SP", "c1,u9,99999,duplicate,XX", "c2,u1,abc,niteroi,RJ",
                       "c3,u3,59000,natal,RN", ",u4,1,keyless,MG"),
        "sellers": t("sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state",
                     "s1,13023.0,campinas,SP", "s2,,curitiba,PR", "s3,50000,recife,PE"),
        "products": t("products", "product_id,product_category_name", "p1,cat_a", "p2,cat_b", "p3,"),
        "categories": t("categories", "product_category_name,product_category_name_english",
                        "cat_a,alpha"),
        "orders": t("orders", "order_id,customer_id,order_status",
                    "o1,c1,delivered", "o2,c2,canceled", "o2,c3,delivered", "o3,c1,shipped",
                    "o4,c3,created", "o5,c2,delivered"),
        "lines": t("lines",
                   "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value",
                   "o1,1,p1,s1,2018-01-10 00:00:00,50.00,5.00",
                   "o1,2,p2,s2,2018-02-10 00:00:00,40.00,5.00",
                   "o1,2,p1,s1,2018-03-10 00:00:00,999.00,9.00",
                   "o2,1,p3,s1,2018-02-15 12:00:00,20.00,10.00",
                   "o3,1,p1,s3,junk,7.00,1.00",
                   "o3,,p1,s1,2018-01-01 00:00:00,1.00,1.00",
                   "o5,1,p1,s1,2018-01-20 00:00:00,25.00,3.00"),
        "payments": t("payments",
                      "order_id,payment_sequential,payment_type,payment_installments,payment_value",
                      "o1,2,,1,30.00", "o1,3,voucher,1,10.00", "o1,1,credit_card,4,60.00",
                      "o2,1,boleto,1,", "o4,1,boleto,1,500.00", "o5,1,credit_card,4,28.00"),
        "reviews": t("reviews", "order_id,review_score",
                     "o1,2", "o1,3", "o2,3", "o2,4", "o5,5"),
    })


@pytest.fixture(scope="module")
def built(raw):
    return star.build_star(raw)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(built):
    cust = {r.customer_id: r for r in built["dim_customers"].collect()}
    assert sorted(cust) == ["c1", "c2", "c3"]
    assert cust["c1"].customer_zip_code_prefix == 1037 and cust["c1"].customer_state == "SP"
    assert cust["c2"].customer_zip_code_prefix is None
    sellers = {r.seller_id: r for r in built["dim_sellers"].collect()}
    assert sellers["s1"].seller_zip_code_prefix == 13023
    products = {r.product_id: r.product_category_name for r in built["dim_products"].collect()}
    assert products == {"p1": "alpha", "p2": None, "p3": None}
    orders = {r.order_id: r.order_status for r in built["dim_orders_context"].collect()}
    assert len(orders) == 5 and orders["o2"] == "canceled"


def test_fact(built):
    got = {(r.order_id, r.order_item_id): r for r in built["fact_order_items"].collect()}
    assert sorted(got) == [("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o5", 1)]
    o11, o12, o21, o31, o51 = (got[k] for k in sorted(got))
    assert (o11.product_id, o11.customer_id, o11.payment_sequential, o11.payment_type,
            o11.payment_installments, o11.payment_value, o11.review_score) == \
        ("p1", "c1", 3, "voucher", 4, Decimal("100.00"), 2)
    assert o12.product_id == "p2" and o12.price == Decimal("40.00")
    assert (o21.customer_id, o21.payment_type, o21.payment_value, o21.review_score) == \
        ("c2", "boleto", Decimal("0.00"), 4)
    assert o31.shipping_limit_date is None and o31.payment_value is None and o31.review_score is None
    assert (o51.payment_type, o51.payment_value, o51.review_score) == ("credit_card", Decimal("28.00"), 5)


def test_questions(built):
    f, dims = built["fact_order_items"], built
    assert _rows(q.total_revenue(f)) == [(Decimal("228.00"),)]
    assert _rows(q.total_orders(f)) == [(4,)]
    assert _rows(q.total_customers(f)) == [(2,)]
    assert _rows(q.average_review_score(f)) == [(3.25,)]
    months = [(r.month.strftime("%Y-%m") if r.month else None, r.revenue)
              for r in q.monthly_revenue(f).collect()]
    assert months == [("2018-01", Decimal("128.00")), ("2018-02", Decimal("100.00")), (None, None)]
    assert _rows(q.top_categories(f, dims["dim_products"])) == [
        ("alpha", Decimal("128.00")), (None, Decimal("100.00"))]
    assert _rows(q.top_sellers(f)) == [
        ("s3", None), ("s1", Decimal("128.00")), ("s2", Decimal("100.00"))]
    assert sorted(_rows(q.orders_by_payment_type(f)), key=str) == sorted(
        [("boleto", 1), ("credit_card", 1), ("voucher", 2), (None, 1)], key=str)
    assert _rows(q.order_value_by_review_score(f)) == [(2, 100.0), (4, 0.0), (5, 28.0), (None, None)]
    ins = _rows(q.freight_by_installments(f))
    assert ins[0] == (1, 10.0) and ins[1][0] == 4 and abs(ins[1][1] - 13 / 3) < 1e-12
    assert ins[2] == (None, 1.0)
    assert _rows(q.revenue_by_state(f, dims["dim_customers"])) == [
        ("SP", Decimal("200.00")), ("RJ", Decimal("28.00"))]


def test_dashboard_measures(built):
    f = built["fact_order_items"]
    months = [(r.month.strftime("%Y-%m") if r.month else None, r.total_orders)
              for r in q.orders_by_month(f).collect()]
    assert months == [("2018-01", 2), ("2018-02", 2), (None, 1)]
    assert _rows(q.orders_by_review_score(f)) == [(2, 1), (4, 1), (5, 1), (None, 1)]
    assert _rows(q.revenue_by_payment_type(f)) == [
        (None, None), ("voucher", Decimal("200.00")), ("credit_card", Decimal("28.00")),
        ("boleto", Decimal("0.00"))]
    assert _rows(analytics.revenue_once_per_order(f)) == [(Decimal("128.00"), 4)]


def test_legacy_column_names(built):
    f = built["fact_order_items"].withColumnsRenamed(
        {"shipping_limit_date": "shipping_date_limit", "payment_installments": "payment_installment"})
    assert [r.revenue for r in q.monthly_revenue(f).collect()][:2] == [Decimal("128.00"), Decimal("100.00")]
    assert q.freight_by_installments(f).columns == ["payment_installments", "average_freight"]


def test_fraction_in_integer_text_fails(spark, raw):
    products = raw["products"].withColumn("product_weight_g", F.lit("12.5"))
    with pytest.raises(Exception, match="integer text with a fraction"):
        star.dim_products(products, raw["categories"]).collect()


def test_money_and_scores(spark):
    from starloom.functions import parse_money, parse_number, parse_timestamp, round_half_even

    df = spark.createDataFrame([("junk", "4.5", "2021"), ("1.005", "five", "2021-01-02T03:04:05"),
                                (" 7.1", "nan", "0000-00-00 00:00:00")], "m string, s string, t string")
    out = df.select(parse_money("m").alias("m"), parse_number("s").alias("s"),
                    round_half_even(parse_number("s")).alias("r"),
                    parse_timestamp("t").cast("string").alias("t")).collect()
    assert [r.m for r in out] == [None, Decimal("1.01"), Decimal("7.10")]
    assert [r.s for r in out] == [4.5, None, None]
    assert out[0].r == 4
    assert [r.t for r in out] == [None, "2021-01-02 03:04:05", None]


def test_ties_at_the_cut_keep_the_lowest_ids(spark):
    rows = [(f"o{i}", 1, f"s{i:02d}", Decimal("10.00")) for i in range(11)]
    f = spark.createDataFrame(rows, "order_id string, order_item_id long, seller_id string, "
                                    "payment_value decimal(18,2)")
    assert [r.seller_id for r in q.top_sellers(f).collect()] == [f"s{i:02d}" for i in range(10)]


def test_csv_with_bom_reordered_columns_and_quoted_newline(spark):
    import os

    from starloom.session import fresh_folder
    from starloom.sources.extracts import read_headed_csv

    folder = fresh_folder(spark, "test-csv")
    os.makedirs(folder)
    # made-up export: byte-order mark, columns out of order, a quoted line
    # break, a doubled quote and an NA marker
    text = ('\ufeffcustomer_state,customer_id,customer_city,customer_unique_id,'
            'customer_zip_code_prefix,row_no\n'
            'SP,c1,"sao\npaulo",u1,01037,1\n'
            'RJ,c2,"rio ""de"" janeiro",NA,NA,2\n')
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = read_headed_csv(spark, folder, RAW_SCHEMAS["customers"])
    dim = {r.customer_id: r for r in star.dim_customers(df).collect()}
    assert dim["c1"].customer_city == "sao\npaulo" and dim["c1"].customer_zip_code_prefix == 1037
    assert dim["c2"].customer_city == 'rio "de" janeiro'
    assert dim["c2"].customer_unique_id is None and dim["c2"].customer_zip_code_prefix is None
    assert dim["c1"].customer_state == "SP"
