"""A corrected edition of a monthly file replaces all that the first one contributed."""

import pytest
from pyspark.sql import functions as F

from regioncast.plans import forecast as fc
from regioncast.plans import incremental
from regioncast.sources.parts import parts

FILE = "trips-2016-02.csv"


@pytest.mark.parametrize("kept", ["passenger_count = 1", "false"])
def test_a_new_edition_equals_a_full_recount(spark, small_dir, tmp_path, kept):
    trips, regions, store = f"{small_dir}/trips.parquet", fc.saved_regions(spark, small_dir), f"{tmp_path}/counts"
    rows = lambda folder: sorted(map(tuple, incremental.merged_counts(spark, folder).collect()))
    files = incremental.source_files(spark, trips)
    incremental.merge_files(spark, trips, files, *regions, store)
    before, versions = rows(store), parts(spark, store)

    landed = spark.read.parquet(trips)
    landed.where((F.col("source_file") != FILE) | F.expr(kept)).write.parquet(f"{tmp_path}/edited")
    assert incremental.merge_file(spark, f"{tmp_path}/edited", FILE, *regions, store, edition="second")
    assert not incremental.merge_file(spark, f"{tmp_path}/edited", FILE, *regions, store, edition="second")
    incremental.merge_files(spark, f"{tmp_path}/edited", files, *regions, f"{tmp_path}/recount")
    assert rows(store) == rows(f"{tmp_path}/recount") != before
    assert {n: v for n, v in parts(spark, store).items() if n != FILE} == {n: v for n, v in versions.items() if n != FILE}

    assert incremental.merge_file(spark, trips, FILE, *regions, store)
    assert rows(store) == before
