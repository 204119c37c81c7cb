"""The command line lists the catalogue and runs a job into Parquet."""

from tickertape.__main__ import jobs, main


def test_every_listed_job_describes_itself(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 50
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_parquet(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "board")
    main(["top_ranked", tiny_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and written.columns[0] == "position"
