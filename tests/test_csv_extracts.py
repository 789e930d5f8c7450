"""Headed CSV extracts load without line numbers; first means file order."""

from __future__ import annotations

import os

import pytest
from starloom.schemas import RAW_SCHEMAS
from starloom.session import fresh_folder
from starloom.sources.extracts import MissingColumnError, read_headed_csv


# Made-up extracts: "a 1.csv" comes before "b.csv", which has other columns in another order.
FILES = {
    "shop_customers.csv/a 1.csv": "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
                                  'c1,u1,01037,"sao\npaulo",SP\nc1,u9,99,later,RJ\n',
    "shop_customers.csv/b.csv": "﻿note,customer_state,customer_city,customer_id,customer_unique_id,customer_zip_code_prefix\n"
                                '"x, y",MG, belo ,c2,u2,\n,RJ,last,c1,u8,5\n',
    "shop_sellers.csv": "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,7,rio,RJ\n",
    "shop_products.csv": ",".join(RAW_SCHEMAS["products"].names[:-1]) + "\np1,livros,1,2,3,4,5,6,7\n",
    "category_names.csv": "product_category_name,product_category_name_english\nlivros,books\nlivros,novels\n",
    "shop_orders.csv": ",".join(RAW_SCHEMAS["orders"].names[:-1])
                       + "\no1,c1,shipped,2022-01-01,,,,\no1,c2,delivered,2022-01-02,,,,\n",
    "order_lines.csv": ",".join(RAW_SCHEMAS["lines"].names[:-1])
                       + "\no1,1,p1,s1,2022-01-05,10.00,1.00\no1,1.0,p1,s1,2022-01-06,20.00,2.00\n",
    "order_payments.csv": ",".join(RAW_SCHEMAS["payments"].names[:-1])
                          + "\no1,1,,1,5.00\no1,2,card,3,5.00\no1,2,cash,3,5.00\n",
    "order_reviews.csv": ",".join(RAW_SCHEMAS["reviews"].names[:-1])
                         + '\nr1,o1,4,,"good,\n""really""",2022-01-09,\n',
}


def write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize("record", ["s2,7,rio,RJ,more", "s2,7,rio"])
def test_records_of_another_length_stop_the_job(spark, record):
    folder = write(fresh_folder(spark, "test-csv"), {"s.csv": FILES["shop_sellers.csv"] + record + "\n"})
    with pytest.raises(Exception, match="(?i)malformed"):
        read_headed_csv(spark, folder, RAW_SCHEMAS["sellers"]).select("seller_id").collect()


def test_a_missing_column_is_an_error(spark):
    folder = write(fresh_folder(spark, "test-csv"), {"a.csv": FILES["shop_sellers.csv"], "b.csv": "seller_id,seller_city\ns2,rio\n"})
    with pytest.raises(MissingColumnError, match="seller_state"):
        read_headed_csv(spark, folder, RAW_SCHEMAS["sellers"])
