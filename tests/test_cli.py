import logging
from datetime import timedelta

import pytest

from liveboard import cli
from liveboard.plans.boards import BoardStore
from liveboard.plans.reporting import CycleError
from liveboard.settings import AlertRules, Database, DenyRule, Settings
from liveboard.sources.scratch import scratch_root
from tests.support import at


def parse(*arguments):
    return vars(cli.build_parser().parse_args(map(str, arguments)))


def test_runs_job_with_options_and_settings_file(spark, messy_dir, tmp_path, folder):
    (tmp_path / "short.toml").write_text("digest_cap = 5")
    options = parse(
        *("rebuild_board", "--source-dir", messy_dir, "--target", folder.url),
        *("--as-of", "2024-01-01T11:58", "--settings", tmp_path / "short.toml"),
        *("--output", tmp_path / "result"),
    )
    cli.run(spark, **options)
    assert BoardStore(folder).times() == [at("11:58")]
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.selectExpr("max(length(comments))").first()[0] == 5


def test_command_cleans_up_scratch_space(spark, messy_dir, tmp_path):
    names_before = scratch_root(spark).names()
    cli.run(
        spark, "evict_closed", source_dir=messy_dir, output=str(tmp_path / "result")
    )
    assert scratch_root(spark).names() == names_before
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_logs_failure_to_configured_handler(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(logging.getLogger("liveboard"), "handlers", [])
    (tmp_path / "broken.toml").write_text(
        'deny_rules = [{ rule_id = "R1", pattern = "(" }]'
    )
    (tmp_path / "log.toml").write_text(f"""
        loggers.liveboard.handlers = ["file"]
        handlers.file = {{ class = "logging.FileHandler", filename = "{tmp_path}/failures.log" }}
        """)
    options = parse(
        *(
            "--log-config",
            tmp_path / "log.toml",
            "refresh_board",
            "--source-dir",
            messy_dir,
        ),
        *("--as-of", "2024-01-01T12:00", "--settings", tmp_path / "broken.toml"),
    )
    with pytest.raises(CycleError):
        cli.run(spark, **options)
    assert (
        "the cycle of 2024-01-01 12:00:00 failed"
        in (tmp_path / "failures.log").read_text()
    )


def test_commands_do_not_default_to_sample_timestamps():
    assert parse("refresh_board", "--source-dir", "tables")["as_of"] > at("12:00")
    with pytest.raises(SystemExit):
        parse("board_history", "--source-dir", "tables")


def test_loads_settings_from_toml(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        retention = 3600
        deny_rules = [{ rule_id = "code", pattern = 'gate \\d+' }]
        alerts = { many_units = 5 }
        database = { url = "jdbc:derby:memory:example", connections = 2 }
        """)
    assert Settings.from_file(path) == Settings(
        retention=timedelta(hours=1),
        deny_rules=(DenyRule("code", r"gate \d+"),),
        alerts=AlertRules(many_units=5),
        database=Database("jdbc:derby:memory:example", connections=2),
    )


@pytest.mark.parametrize(
    "text", ["retension = 60", "digest_cap = 0", "call_lookback = -1"]
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(ValueError, match=text.split()[0]):
        Settings.from_file(tmp_path / "bad.toml")
