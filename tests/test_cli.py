import os

from orderlens.__main__ import job_names, main


def test_cli_lists_and_writes(spark, data_dir, tmp_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "sales_by_year" in listed and "delivery_model_job" in listed
    out = os.path.join(tmp_dir, "by_year")
    assert main(["sales_by_year", os.path.join(data_dir, "odd"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 3
