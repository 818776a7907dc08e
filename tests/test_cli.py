import pytest

from orderlake.__main__ import main, resolve
from orderlake.plans import reports


def test_resolve_names_jobs():
    assert resolve("reports.gmv_by_category") is reports.gmv_by_category
    for bad in ["nothing", "os.system", "reports._rollup", "reports.no_such_job"]:
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_result(spark, sf_small, scratch_dir):
    main(["reports.dedup_stats", sf_small, "--out", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 1
