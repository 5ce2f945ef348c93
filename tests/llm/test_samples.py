"""Bounded samples: never more than asked for, all of a small group, the same again."""

from formtable.llm.samples import sample_per_group


def test_sample_per_group(spark):
    rows = [(i, "big") for i in range(5000)] + [(i, "small") for i in range(30)] + [(None, "big"), (1, None)]
    frame = spark.createDataFrame(rows, "id long, kind string")
    got = sorted(map(tuple, sample_per_group(frame, "kind", "id", 400).collect()))
    assert [sum(k == kind for _, k in got) for kind in ("big", "small")] == [400, 30]
    assert got == sorted(map(tuple, sample_per_group(frame.repartition(7), "kind", "id", 400).collect()))
