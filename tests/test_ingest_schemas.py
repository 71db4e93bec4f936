"""One file that differs from the declared schema spoils its folder (all rows are made up)."""

from __future__ import annotations

import pytest

from marquee.sources import ingest

GOOD = ("g1", "Drama", "text")


@pytest.mark.parametrize("columns, row, says", [
    ("genre_id string, genre_name string", ("g2", "Crime"), "lacks description"),
    ("genre_id string, genre_name string, description int", ("g2", "Crime", 3), "types"),
    ("genre_id string, genre_name string, description string, extra int", ("g2", "Crime", "", 3), "extra"),
])
def test_one_bad_file_is_found(spark, tmp_path, columns, row, says):
    path = str(tmp_path / "odd name" / "genres.parquet")
    good = spark.createDataFrame([GOOD] * 40, "genre_id string, genre_name string, description string").repartition(4)
    good.write.parquet(path)
    assert ingest.read_checked(spark, str(tmp_path / "odd name"), "genres").count() == 40
    spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ingest.SchemaMismatch, match=says):
        ingest.read_checked(spark, str(tmp_path / "odd name"), "genres")


def test_fields_of_structs_are_checked(spark, tmp_path, mid_dir):
    users = ingest.read_checked(spark, mid_dir, "users").limit(9)
    users.write.parquet(str(tmp_path / "users.parquet"))
    ingest.read_checked(spark, str(tmp_path), "users")
    users.withColumn("staff", users.staff.dropFields("position")).write.mode("append").parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(ingest.SchemaMismatch, match="lacks staff.position"):
        ingest.read_checked(spark, str(tmp_path), "users")
