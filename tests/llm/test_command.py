import pytest

from tillhouse.llm.__main__ import main


def test_job_writes_all_output_rows(spark, sample_dir, tmp_path):
    main(["nearest_embeddings", sample_dir, str(tmp_path / "hits")])
    assert spark.read.parquet(str(tmp_path / "hits")).count() == 50


def test_help_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "convert_arc" in capsys.readouterr().out
