import pytest

from lakeshift import storage
from lakeshift.cli import main


@pytest.fixture
def run(spark, lake, capsys):
    """Run a CLI command against the test lake, assert that it succeeds, and return its stdout."""

    def run_command(command: str, *args: object) -> str:
        assert main([command, lake.root, *map(str, args)], spark) == 0
        return capsys.readouterr().out

    return run_command


def test_failures_return_nonzero_exit_code(spark, lake, capsys):
    # Simulate a truncated commit record.
    storage.create_text(lake.table("broken").ledger.record_path(0), "{")
    assert main(["maintain", lake.root], spark) == 1
    for args, expected_error in [
        (["history", lake.root, "absent"], "There is no table"),
        (["maintain", f"{lake.root} mistyped"], "There is no lake"),
        (["copy", lake.root, f"{lake.root} mistyped"], "There is no folder"),
        (["sql", lake.root, "SELECT absent"], "UNRESOLVED_COLUMN"),
    ]:
        with pytest.raises(SystemExit, match="2"):
            main(args, spark)
        assert expected_error in capsys.readouterr().err
