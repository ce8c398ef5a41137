"""Streams over landed tables resume, and start anew when landed files were replaced."""

import os
import shutil

from navpulse.operators import cleaning
from navpulse.plans import jobs
from navpulse.plans.resume import stream_home


def test_streams_find_their_progress_again(spark, data_root, tmp_path):
    landed = tmp_path / "nav_history.parquet"
    shutil.copyfile(os.path.join(data_root, "sf0.001", "nav_history.parquet"), landed)
    home = stream_home(spark, str(tmp_path), "nav_history", "test")
    assert stream_home(spark, str(tmp_path), "nav_history", "test") == home
    clean = sorted(map(tuple, cleaning.clean_nav(spark.read.parquet(str(landed))).collect()))
    for _ in range(2):
        assert sorted(map(tuple, jobs.nav_store_incremental_append(spark, str(tmp_path)).collect())) == clean
    shutil.copyfile(os.path.join(data_root, "sf0.1", "nav_history.parquet"), landed)
    assert stream_home(spark, str(tmp_path), "nav_history", "test") != home
    clean = sorted(map(tuple, cleaning.clean_nav(spark.read.parquet(str(landed))).collect()))
    assert sorted(map(tuple, jobs.nav_store_incremental_append(spark, str(tmp_path)).collect())) == clean
