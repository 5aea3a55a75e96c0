from tablewright import cli


def test_list_command_prints_job_descriptions(capsys):
    cli.main(["list"])
    assert "top_waiters: The ten waiters" in capsys.readouterr().out


def test_job_command_writes_output(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "job",
            "filter_time_range",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15
