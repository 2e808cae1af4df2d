import os

import pytest

from rivulet.functions.routing import route_tags
from rivulet.operators import fold as folds
from rivulet.operators import  words
from tests.conftest import rows_of

FOLDERS = ["sf0.01", "odd"]
READING_DDL = "seq bigint, id string, timestamp bigint, temperature double"


def _base(data_root, folder):
    return os.path.join(data_root, folder)


def test_non_commutative_fold_keeps_arrival_order(spark):
    # string concatenation is order-sensitive: the result spells the arrival order
    df = spark.createDataFrame([(3, "k", "c"), (1, "k", "a"), (2, "k", "b"), (1, "j", "x")],
                               "seq long, key string, text string")

    def concat(acc, row):
        return {"seq": row["seq"], "key": row["key"], "text": acc["text"] + row["text"]}

    got = sorted(rows_of(folds.ordered_fold(df, "key", ["seq"], concat,
                                            "seq bigint, key string, text string")))
    assert got == [(1, "j", "x"), (1, "k", "a"), (2, "k", "ab"), (3, "k", "abc")]
