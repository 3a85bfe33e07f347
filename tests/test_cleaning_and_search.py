"""The cleaning chain and name search on hand-written page documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deckhand.operators.cleaning import clean_pages
from deckhand.schemas import PAGE_SCHEMA

# Page documents made up for the test: extra fields, missing fields, null and
# empty arrays, a null card, repeated cards and an empty page.
PAGES = [
    '{"cards":[{"id":"1","name":"Ember Drake","subtypes":["Drake","Scout"],"text":"Flying\\nHaste","artist":"A. Roe","rarity":"Rare","imageUrl":"u1","extra":3},{"id":"2","name":"Ember Drake"},{"id":"3","name":"Blank","imageUrl":""}]}',
    '{"cards":[{"id":"4","imageUrl":"u4"},{"id":"5","name":"100% Æther","subtypes":["Wall",null,"Golem"],"imageUrl":" "},null]}',
    '{"cards":[{"id":"6","name":"Twin","subtypes":[],"imageUrl":"u6"},{"id":"6","name":"Twin","subtypes":[],"imageUrl":"u6"}]}',
    '{"cards":[]}',
    "{}",
]

CURATED = [
    ("Ember Drake", "Drake, Scout", "Flying\nHaste", "A. Roe", "Rare", "u1"),
    ("", "", "", "", "", "u4"),
    ("100% Æther", "Wall, Golem", "", "", "", " "),
    ("Twin", "", "", "", "", "u6"),
    ("Twin", "", "", "", "", "u6"),
]


@pytest.fixture(scope="module")
def curated(spark):
    pages = spark.createDataFrame([(p,) for p in PAGES], "body string")
    parsed = pages.select(F.from_json("body", PAGE_SCHEMA, {"mode": "FAILFAST"}).alias("p")).select("p.cards")
    return clean_pages(parsed)


def test_cleaning_chain(curated):
    assert sorted(tuple(r) for r in curated.collect()) == sorted(CURATED)


def test_cleaning_plan_is_narrow(curated):
    plan = curated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
