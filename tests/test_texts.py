"""Parsing of raw order text: SQL comparison plus hand-made edge cases."""

import pytest
from pyspark.sql import functions as F
from orderpulse.plans import texts
from tests.conftest import assert_same_bag

CASES = [
    ("line_text_parse", texts.line_text_parse, texts.LINE_TEXT_PARSE_SQL),
    ("invalid_line_text", texts.invalid_line_text, texts.INVALID_LINE_TEXT_SQL),
    ("order_text_parse", texts.order_text_parse, texts.ORDER_TEXT_PARSE_SQL),
    ("order_text_rejects", texts.order_text_rejects, texts.ORDER_TEXT_REJECTS_SQL),
    ("raw_order_assembly", texts.raw_order_assembly, texts.RAW_ORDER_ASSEMBLY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd_dir, name, job, sql):
    assert_same_bag(job(spark, odd_dir), odd_dir, sql)
