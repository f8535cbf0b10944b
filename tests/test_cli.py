import pytest

from ebbwatch import cli
from ebbwatch.catalog import all_jobs
from tests.helpers import read


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())
