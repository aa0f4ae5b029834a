"""Tests for the command-line interface."""

from datetime import date

import pytest

from holdfast import cli


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.available_queries())
    assert "published_model" not in cli.available_queries()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_query", "data"], "there is no query"),
        (["roc_auc", "data", "speed=1"], "has no option 'speed'"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
    assert message in capsys.readouterr().err


def test_save_option_writes_query_result(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "error_cost",
            small_data,
            "--save",
            str(tmp_path / "costs"),
            "--format",
            "json",
        ]
    )
    assert "cost_without_model" in spark.read.json(str(tmp_path / "costs")).columns
