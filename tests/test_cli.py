from paysentry.__main__ import main


def test_cli_runs_a_named_job(spark, tables, tmp_path):
    out = str(tmp_path / "check")
    assert main(["job", "model-check", "--tables", tables, "--out", out]) == 0
    report = spark.read.parquet(out)
    assert report.count() == 10 and report.where("valid").count() == 10


def test_cli_daily_batch(spark, tables, tmp_path, capsys):
    assert main(["daily-batch", "--tables", tables, "--lake", str(tmp_path / "lake")]) == 0
    assert "gold rows:" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "lake" / "gold")).count() > 0
