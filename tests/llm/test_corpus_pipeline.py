"""Stages of corpus preparation, on documents made up for the test."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, drop_near_copies


def test_near_copies_with_null_or_repeated_ids(spark):
    draw = random.Random(3)
    own = lambda: " ".join(f"w{draw.randrange(10**6)}" for _ in range(60))
    first, second, third = own(), own(), own()
    single = [(None, own()), (None, own()), (4, own()), (4, own()), (None, ""), (None, None)]
    copies = [(9, f"{first} end"), (3, first), (None, f"{first} more"), (None, second), (None, f"{second} end"), (4, third), (4, f"{third} end")]
    docs = spark.createDataFrame(copies + single, "doc_id long, text string")
    got = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert len(got) == 3 + len(single)
    assert set(single) | {(3, first)} <= set(got)
    assert len({(None, second), (None, f"{second} end")} & set(got)) == 1
    assert len({(4, third), (4, f"{third} end")} & set(got)) == 1


#: Names that the operators use for columns of their own.
CLASHING = "score long, copy string, row_number long, text_sha256 string, turn long, number long, size string, times long, `group` long, row string"


def test_every_stage_keeps_odd_rows_and_columns_apart(spark, tmp_path):
    """Ids are null or repeat, and further columns have clashing names."""
    draw = random.Random(5)
    text = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    rows = []
    for i in range(400):
        doc_id, source = draw.choice([None, 7, i]), "abc"[i % 3]
        rows.append((doc_id, text(10), "xx", source, 5, i, "c", i, "sha", i, i, "s", i, i, "r"))
    rows += rows[:20] + [(None, None, None, None, None, *rows[0][5:]), (3, "", None, "a", 0, *rows[0][5:])]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    labels = [(i, i % 2, 0) for i in range(0, 400, 3)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    distinct = len({r[1] or "" for r in rows})
    sizes = []
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0].strip("`") for f in schema.split(", ")]
        got = [tuple(r) for r in docs.collect()]
        assert set(got) <= set(rows), name
        sizes.append(len(got))
        docs = spark.createDataFrame(got, schema)
    assert sizes[:3] == [len(rows), distinct, distinct]
    words = {s: 10 * sum(r[3] == s for r in got) for s in "abc"}
    total = 10 * (distinct - 1)
    # Weights 5, 2, 1 and 5 again for the null source, which has no words; a source is repeated three times at most.
    targets = {"a": total * 5 / 8, "b": total * 2 / 8, "c": total / 8}
    assert all(abs(words[s] - targets[s]) <= 20 for s in "abc")
    packed = STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.agg({"length": "sum"}).first()[0] > 0
