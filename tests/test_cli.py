from pathlib import Path

import pytest

from tests.support import data_dir, collect_sorted_rows
from tillwise import cli
from tillwise.models.encoders import Expressions
from tillwise.models.saving import save_model
from tillwise.sources.files import write_table


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--result" in capsys.readouterr().out


def test_analyse_command_writes_result(spark, tmp_path):
    cli.main(
        [
            "analyse",
            "--name",
            "receipt_histogram",
            "--data-dir",
            data_dir("sf0.001"),
            "--result",
            f"{tmp_path}/bins",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/bins").count() == 50


def test_score_command_requires_and_applies_saved_model(spark, table, tmp_path, capsys):
    argv = [
        "score",
        "--model",
        f"{tmp_path}/model",
        "--table",
        f"{tmp_path}/rows",
        "--result",
        f"{tmp_path}/scored",
    ]
    write_table(table([(2,)], "x int"), f"{tmp_path}/rows")
    with pytest.raises(SystemExit, match="2"):
        cli.main(argv)
    assert "no model has been saved" in capsys.readouterr().err

    save_model(spark, Expressions({"prediction": "x * 10"}, []), f"{tmp_path}/model")
    cli.main(argv)
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/scored")) == [(2, 20)]


def test_docs_list_every_job_and_analysis():
    root = Path(__file__).parents[1]
    for filename, names in (("README.md", cli.JOBS), ("ANALYSES.md", cli.ANALYSES)):
        text = (root / filename).read_text(encoding="utf-8")
        assert [name for name in names if name not in text] == []
