"""Tests for the CLI commands, run in the order an operator would use them."""

import json

import pytest
from tuneloom import cli
from tuneloom.jobs.maintain import metadata_table
from tuneloom.streaming.features import feature_table, play_count_table
from tuneloom.streaming.monitoring import alert_table


def read_json(path):
    return json.loads(path.read_text())


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        cli.parse_command([name, "--help"])
    assert f"tuneloom {name}" in capsys.readouterr().out
