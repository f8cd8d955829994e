"""The command-line runner lists the jobs and writes a job's result."""

from tablekit.__main__ import jobs, main


def test_every_job_is_listed_once():
    names = jobs()
    assert len(names) == len(set(names)) >= 60
    assert "weekly_country_monitor" in names and "hero_weight_quartiles" in names


def test_run_writes_the_result(spark, data_dir, scratch):
    out = f"{scratch}/basket"
    assert main(["run", "basket_size_by_country_2010", "--tables", f"{data_dir}/sf0.001",
                 "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["country", "sales", "invoices", "basket_size"]
    assert written.count() > 0
