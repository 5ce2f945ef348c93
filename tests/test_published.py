"""Published tables stay readable while they are replaced."""

import pytest
from pyspark.sql import functions as F

from formtable.sources.published import publish, read_published


def test_readers_keep_the_last_whole_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_published(spark, path) is None
    for version in range(1, 5):
        before = read_published(spark, path)
        with pytest.raises(Exception, match="stopped midway"):
            publish(spark.range(9).select(F.raise_error(F.lit("stopped midway")).cast("long").alias("id")), path)
        publish(spark.range(version), path)
        assert read_published(spark, path).count() == version
        assert before is None or before.count() == version - 1
    assert sorted(p.name for p in (tmp_path / "table").iterdir()) == ["0", "1", "ready"]
