import itertools
import random

import pytest

from tessera.operators import answers as ans


def test_gyear_edge_values(spark):
    # Invented bindings with zero, negative, padded and oversized years.
    rows = [("gold", 1, i, "y", "typed-literal", "http://www.w3.org/2001/XMLSchema#gYear", v, "date", None)
            for i, v in enumerate(["1261", "0", "-44", "0042", "12000", "abc"])]
    b = spark.createDataFrame(rows, "run string, question_id long, position int, var string, kind string, "
                                    "datatype string, value string, answer_type string, class_uri string")
    got = {r.value: r.day for r in ans.gyear_to_date(b).collect()}
    assert str(got["1261"]) == "1261-01-01" and str(got["0042"]) == "0042-01-01"
    assert got["0"] is None and got["-44"] is None and got["12000"] is None and got["abc"] is None
    out = {r.answer_pos: r.value_out for r in ans.filter_answers(b).collect()}
    assert out[0] == "1261-01-01" and out[1] == "0" and out[3] == "0042-01-01"
