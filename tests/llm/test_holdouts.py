"""The scoring queries learn nothing from the rows that they hold out, and hold out the right ones."""

from __future__ import annotations

import os
import zlib

import duckdb
import pytest

from rivulet.llm import queries

CASES = [
    (queries.toxicity_scores, 5, 0, "labels", "1 - toxic AS toxic"),
    (queries.quality_scores, 3, 1, "labels", "1 - quality AS quality"),
    (queries.languages, 4, 2, "documents", "'xx' AS lang"),
]


@pytest.mark.parametrize("query,folds,fold,table,change", CASES, ids=[case[0].__name__ for case in CASES])
def test_labels_of_held_out_rows_change_nothing(spark, sf_small, scratch, query, folds, fold, table, change):
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
    db = duckdb.connect()
    db.create_function("held", held, ["BIGINT"], "BOOLEAN")
    for name in ("documents", "labels"):
        source = f"'{os.path.join(sf_small, name)}.parquet'"
        changed = f"SELECT * REPLACE ({change}) FROM {source} WHERE held(doc_id) UNION ALL SELECT * FROM {source} WHERE NOT held(doc_id)"
        db.execute(f"COPY ({changed if name == table else f'SELECT * FROM {source}'}) TO '{scratch}/{name}.parquet' (FORMAT parquet)")
    before, after = ({r.doc_id: r for r in query(spark, base).collect()} for base in (sf_small, scratch))
    assert all(row.held_out == held(doc_id) for doc_id, row in before.items())
    assert before.keys() == after.keys()
    for doc_id, row in before.items():
        assert row.score == pytest.approx(after[doc_id].score, abs=1e-6)


def test_every_seventh_row_takes_the_next_label_before_negatives_are_mined(spark, sf_small):
    rows = duckdb.sql(f"SELECT vec_id, embedding, label FROM '{sf_small}/embeddings.parquet'").fetchall()
    label = {i: (own + 1) % 10 if i % 7 == 0 else own for i, _, own in rows}
    found = queries.hard_negative_rows(spark, sf_small).collect()
    assert found and {r.anchor_id % 100 for r in found} == {0}
    assert all(label[r.anchor_id] == label[r.positive_id] != label[r.negative_id] for r in found)
    assert all(30 * r.positive_score <= 100 * r.negative_score <= 90 * r.positive_score for r in found)
