"""End-to-end CLI tests, from files on disk to the dashboard datasets."""

import re
from pathlib import Path

import pytest

from curbcast.cli import build_parser, main
from curbcast.queries.catalog import QUERIES


@pytest.fixture
def command(spark, warehouse, tmp_path_factory):
    def run(name, *arguments):
        output = str(tmp_path_factory.mktemp(name) / "result")
        main([name, warehouse.root, *map(str, arguments), "--output", output])
        return spark.read.parquet(output)

    return run


def test_query_command_prints_named_query_result(spark, folders, capsys):
    main(["query", "top_zones", folders["small"]])
    assert "Lantern Cross Terminal" in capsys.readouterr().out


def test_unknown_query_exits_and_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "nothing", "anywhere"])
    assert "top_zones" in capsys.readouterr().err


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(QUERIES) <= set(re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE))
