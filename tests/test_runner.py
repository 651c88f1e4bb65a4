import pytest

from newsflow.__main__ import find_job, main
from newsflow.plans import analytics


def test_find_job_and_unknown_job():
    assert find_job("alert_board") is analytics.alert_board
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runner_writes_output(spark, sf001, tmp_path):
    out = tmp_path / "overview"
    main(["symbol_overview", sf001, str(out), "--as-of", "2026-03-27 18:00:00"])
    written = spark.read.parquet(str(out))
    assert written.count() == analytics.symbol_overview(spark, sf001).count()
    with pytest.raises(Exception):
        main(["symbol_overview", sf001, str(out)])
    with pytest.raises(SystemExit):
        main(["decode_messages", sf001, str(tmp_path / "x"), "--as-of", "2026-03-27 18:00:00"])
