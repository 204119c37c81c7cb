"""Which texts count as a snapshot document, element by element."""

import pytest
from tickertape.operators.refine import refine

GOOD = '{"data":[{"id":"a"}],"timestamp":1000}'

# Made up for the test: texts that hold a document but are not one.
NOT_ONE_DOCUMENT = [
    GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, "{'data':[{'id':'a'}]}", '{"data":[{"id":"a"}],"n":NaN}',
    GOOD + ',"more":{"a":1}', GOOD + ',"end":1} x', GOOD + "] x", GOOD + "}", "[" + GOOD + "]", "", "null", "5",
]


def _ids(spark, text):
    return [row.id for row in refine(spark.createDataFrame([(text,)], "value string"), "a", "2024-01-01").collect()]


@pytest.mark.parametrize("text", NOT_ONE_DOCUMENT)
def test_text_that_is_not_one_object_gives_no_rows(spark, text):
    assert _ids(spark, text) == []


def test_an_odd_element_leaves_its_neighbours_alone(spark):
    assert _ids(spark, '{"data":[5,{"id":"d"},null,"x",[1],{"id":"e"}],"timestamp":1}') == [None, "d", None, None, None, "e"]
    assert _ids(spark, '  {"data":[{"id":"a"}], "extra":{"b":[1,2]}}\n') == ["a"]
